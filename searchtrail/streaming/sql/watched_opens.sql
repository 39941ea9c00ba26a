WITH hits AS (
  SELECT DISTINCT source, ts, search_id, unnest(doc_ids) AS doc_id
  FROM fields WHERE marker = 'DOC_OPEN' AND ts IS NOT NULL AND search_id IS NOT NULL
)
SELECT date_trunc('hour', ts) + to_minutes(minute(ts) // 15 * 15 - back) AS window_start, doc_id, count(*) AS open_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM hits SEMI JOIN watched USING (doc_id)) GROUP BY ALL
