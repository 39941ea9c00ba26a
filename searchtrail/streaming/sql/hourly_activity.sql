SELECT date_trunc('hour', ts) AS hour_start, marker, count(*) AS line_count,
  count(*) FILTER (delay > 3600) AS late_count, max(delay) AS max_lag_seconds
FROM (
  SELECT DISTINCT source, line_no, marker, ts, date_diff('second', ts, date_trunc('second', received_at)) AS delay
  FROM fields JOIN log_lines USING (source, line_no) WHERE marker IS NOT NULL AND ts IS NOT NULL
) GROUP BY ALL
