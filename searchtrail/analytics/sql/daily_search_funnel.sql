SELECT event_date, event, count(*) AS search_count, count(*) FILTER (result_count > 0) AS with_results,
  count(best_rank) AS with_open, count(best_rank) / count(*) AS open_rate, avg(coalesce(1 / best_rank, 0)) AS mean_reciprocal_rank
FROM outcomes GROUP BY ALL
