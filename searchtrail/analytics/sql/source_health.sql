SELECT source, count(*) AS line_count, (sum(copies) - count(*))::BIGINT AS resent_rows,
  max(line_no) - min(line_no) + 1 - count(*) AS missing_lines, count(*) - count(line) AS null_lines,
  count(*) FILTER (received_at > soonest_later) AS overtaken_lines, count(*) FILTER (ts < previous_ts) AS clock_reversals
FROM (
  SELECT *, min(received_at) OVER (in_file ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS soonest_later,
    lag(ts IGNORE NULLS) OVER in_file AS previous_ts
  FROM fields JOIN (SELECT source, line_no, received_at, count(*) AS copies FROM log_lines GROUP BY ALL) USING (source, line_no)
  WINDOW in_file AS (PARTITION BY source ORDER BY line_no)
) GROUP BY source
