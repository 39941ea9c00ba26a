WITH filled AS (
  SELECT source, block_no, string_agg(DISTINCT tokens[1], ' ' ORDER BY tokens[1]) AS names
  FROM placed JOIN searches USING (source, block_no) WHERE line_no > first_line_no AND NOT in_tail GROUP BY ALL
)
SELECT coalesce(names, '') AS field_names, count(*) AS search_count, count(*) FILTER (result_count = 0) AS empty_count,
  count(best_rank) AS with_open, avg(result_count) AS mean_results
FROM outcomes LEFT JOIN filled USING (source, block_no) WHERE has_tail GROUP BY ALL
