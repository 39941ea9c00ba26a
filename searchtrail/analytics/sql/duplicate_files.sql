SELECT source, min(source) OVER copies AS keeper, count(*) OVER copies AS group_size, len(texts) AS line_count
FROM (SELECT source, list(coalesce(line, '') ORDER BY line_no) AS texts FROM lines GROUP BY ALL)
WINDOW copies AS (PARTITION BY texts) QUALIFY group_size > 1
