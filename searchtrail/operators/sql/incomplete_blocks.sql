SELECT source, block_no, b.event,
  CASE WHEN block_no = 0 THEN 'orphan' WHEN bad_ts THEN 'bad_timestamp' WHEN b.ts IS NULL THEN 'missing_date' ELSE 'missing_id' END AS reason,
  first_line_no, string_agg(coalesce(line, ''), chr(10) ORDER BY line_no) AS raw_text
FROM blocks b JOIN placed USING (source, block_no)
WHERE block_no = 0 OR (b.event NOT LIKE 'SESSION%' AND NOT complete)
GROUP BY ALL HAVING sum(len(tokens)) > 0
