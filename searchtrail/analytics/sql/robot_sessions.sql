WITH bursts AS (
  SELECT source, session_no, ts,
    count(*) OVER (PARTITION BY source, session_no ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS burst
  FROM searches
)
SELECT source, session_no, max(burst) AS peak_searches, first(ts ORDER BY burst DESC, ts) AS peak_start, count(*) AS search_count,
  (SELECT count(*) FROM opens o WHERE o.source = b.source AND o.session_no = b.session_no) AS open_count
FROM bursts b GROUP BY source, session_no HAVING peak_searches >= 10
