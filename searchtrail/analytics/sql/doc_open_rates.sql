SELECT doc_id, count(*) AS shown_count, count(*) FILTER (opened) AS opened_count, avg(result_rank) AS mean_rank,
  sum(rank_rate) AS expected_opens, opened_count / nullif(expected_opens, 0) AS lift
FROM (SELECT *, avg(opened::INT) OVER (PARTITION BY result_rank) AS rank_rate FROM results) GROUP BY doc_id
