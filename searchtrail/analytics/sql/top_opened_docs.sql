SELECT event_date, doc_id,
  (row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, doc_id))::INT AS list_pos,
  count(*) AS open_count, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM opens GROUP BY event_date, doc_id QUALIFY list_pos <= 10
