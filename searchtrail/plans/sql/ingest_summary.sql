SELECT event_date, event, block_count, source_count, coalesce(mention_count, 0) AS mention_count, coalesce(doc_count, 0) AS doc_count
FROM (SELECT event_date, event, count(*) AS block_count, count(DISTINCT source) AS source_count FROM blocks WHERE complete GROUP BY ALL)
LEFT JOIN (SELECT event_date, event, count(*) AS mention_count, count(DISTINCT doc_id) AS doc_count FROM mentions GROUP BY ALL)
  USING (event_date, event)
