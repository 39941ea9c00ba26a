SELECT a.query_text AS from_query, b.query_text AS to_query, count(*) AS pair_count,
  count(*) FILTER (a.result_count = 0) AS after_empty, count(*) FILTER (a.opened_count = 0 AND b.opened_count > 0) AS rescued_count
FROM outcomes a ASOF JOIN outcomes b ON a.source = b.source AND a.session_no = b.session_no AND a.block_no < b.block_no
GROUP BY ALL HAVING bool_and(a.query_text <> b.query_text)
