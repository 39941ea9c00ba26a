WITH compared AS (
  SELECT source,
    count(*) FILTER (o.line_no IS NULL) AS inserted_lines,
    count(*) FILTER (o.line_no IS NOT NULL AND coalesce(o.line, '') <> n.line) AS updated_lines,
    count(*) FILTER (n.line_no IS NULL) AS deleted_lines
  FROM (FROM table_lines SEMI JOIN current_files USING (source)) o FULL JOIN file_lines n USING (source, line_no) GROUP BY ALL
)
SELECT source,
  CASE WHEN source NOT IN (SELECT source FROM current_files) THEN 'kept'
       WHEN source NOT IN (SELECT source FROM table_lines) THEN 'added'
       WHEN inserted_lines + updated_lines + deleted_lines = 0 THEN 'unchanged' ELSE 'replaced' END AS action,
  coalesce(inserted_lines, 0) AS inserted_lines, coalesce(updated_lines, 0) AS updated_lines,
  coalesce(deleted_lines, 0) AS deleted_lines, coalesce(line_count, 0) AS line_count
FROM (SELECT source FROM table_lines UNION SELECT source FROM current_files)
LEFT JOIN compared USING (source)
LEFT JOIN (SELECT source, count(*) AS line_count FROM merged_lines GROUP BY ALL) USING (source)
