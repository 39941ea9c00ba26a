SELECT query_text, count(*) AS search_count, count(DISTINCT (source, session_no)) AS session_count,
  count(*) FILTER (result_count = 0) AS empty_count, count(best_rank) AS with_open,
  (SELECT doc_id FROM results r WHERE opened AND r.query_text = o.query_text GROUP BY doc_id ORDER BY count(*) DESC, doc_id LIMIT 1) AS top_doc_id
FROM outcomes o WHERE query_text IS NOT NULL GROUP BY query_text
