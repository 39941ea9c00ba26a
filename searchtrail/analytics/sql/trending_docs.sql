SELECT doc_id, d.event_date,
  count(*) FILTER (d.event_date = o.event_date) AS day_opens,
  count(*) FILTER (d.event_date - o.event_date BETWEEN 0 AND 6) AS week_opens,
  count(*) FILTER (d.event_date - o.event_date BETWEEN 7 AND 13) AS previous_week_opens,
  week_opens / nullif(previous_week_opens, 0) AS growth
FROM (SELECT DISTINCT doc_id, event_date FROM opens) d JOIN opens o USING (doc_id) GROUP BY doc_id, d.event_date
