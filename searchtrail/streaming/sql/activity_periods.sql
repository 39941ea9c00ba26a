WITH gaps AS (
  SELECT source, ts, marker, date_diff('second', lag(ts) OVER (PARTITION BY source ORDER BY ts), ts) AS gap
  FROM fields WHERE ts IS NOT NULL
)
SELECT source, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS line_count, count(*) FILTER (marker = 'DOC_OPEN') AS open_lines
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY source ORDER BY ts) AS period FROM gaps) GROUP BY source, period
