WITH running AS (
  SELECT source, line_no, tokens,
    (first(ts IGNORE NULLS) OVER so_far)::DATE AS known_day, first(search_id IGNORE NULLS) OVER so_far AS known_id
  FROM kept_lines WHERE event = 'CARD_SEARCH_START' WINDOW so_far AS (PARTITION BY source ORDER BY line_no)
),
credited AS (
  SELECT source, known_day, known_id, unnest(tokens) AS doc_id
  FROM (SELECT source, line_no, tokens FROM running) waiting
  ASOF JOIN (SELECT source AS same_source, line_no, known_day, known_id FROM running WHERE known_day IS NOT NULL OR known_id IS NOT NULL) ready
    ON source = same_source AND waiting.line_no <= ready.line_no
)
SELECT 'CARD_SEARCH_START' AS event, doc_id, count(source) AS mention_count
FROM watched LEFT JOIN (SELECT DISTINCT * FROM credited) USING (doc_id) GROUP BY ALL
