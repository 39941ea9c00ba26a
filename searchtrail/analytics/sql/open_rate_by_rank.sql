SELECT event, result_rank, count(*) AS shown_count, count(*) FILTER (opened) AS opened_count, avg(opened::INT) AS open_rate
FROM results GROUP BY ALL
