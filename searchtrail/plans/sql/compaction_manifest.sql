SELECT delivery_id, source,
  CASE WHEN content IS NULL THEN 'failed' WHEN source[1] IN ('_', '.') THEN 'hidden'
       WHEN packed_lines IS NULL THEN 'superseded' ELSE 'packed' END AS status,
  octet_length(content) AS byte_count, coalesce(packed_lines, 0) AS line_count
FROM log_files
LEFT JOIN (SELECT delivery_id, count(line_no) AS packed_lines FROM current_files LEFT JOIN file_lines USING (source) GROUP BY ALL)
  USING (delivery_id)
