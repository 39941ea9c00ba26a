SELECT event_date, search_id, doc_id, coalesce(b.open_count, 0) AS block_count, coalesce(f.open_count, 0) AS file_count,
  CASE WHEN file_count = 0 THEN 'block_only' WHEN block_count = 0 THEN 'file_only'
       WHEN block_count = file_count THEN 'equal' ELSE 'different' END AS verdict
FROM (FROM matched_counts WHERE event = 'QS') b FULL JOIN file_counts f USING (event_date, search_id, doc_id)
