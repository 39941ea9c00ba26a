SELECT typed_text, (row_number() OVER (PARTITION BY typed_text ORDER BY success_count DESC, query_text))::INT AS list_pos,
  query_text, success_count
FROM (
  SELECT *, unnest([query_text[:k] FOR k IN generate_series(1, length(query_text))]) AS typed_text
  FROM (
    SELECT query_text, count(DISTINCT search_id) AS success_count
    FROM results WHERE opened AND query_text IS NOT NULL GROUP BY query_text HAVING success_count >= 2
  )
) QUALIFY list_pos <= 10
