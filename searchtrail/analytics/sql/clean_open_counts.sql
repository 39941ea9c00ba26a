WITH copies AS (
  SELECT source FROM (SELECT source, list(coalesce(line, '') ORDER BY line_no) AS texts FROM lines GROUP BY ALL)
  QUALIFY source > min(source) OVER (PARTITION BY texts)
),
robots AS (
  SELECT source, session_no FROM searches
  QUALIFY count(*) OVER (PARTITION BY source, session_no ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) >= 10
)
SELECT event_date, search_id, doc_id, count(*) AS open_count, count(*) FILTER (is_copy) AS copied_opens,
  count(*) FILTER (is_robot AND NOT is_copy) AS robot_opens, count(*) FILTER (NOT is_robot AND NOT is_copy) AS clean_opens
FROM (
  SELECT *, source IN (FROM copies) AS is_copy, EXISTS (FROM robots r WHERE r.source = o.source AND r.session_no = o.session_no) AS is_robot
  FROM opens o SEMI JOIN (FROM mentions WHERE event = 'QS') USING (event_date, search_id, doc_id)
) GROUP BY ALL
