SELECT event_date, search_id, count(DISTINCT source) AS source_count, count(*) AS search_count,
  count(DISTINCT coalesce(docs, [])) AS result_lists,
  (SELECT count(*) FROM opens o WHERE o.event_date = s.event_date AND o.search_id = s.search_id) AS open_count
FROM searches s LEFT JOIN (SELECT source, block_no, list(doc_id ORDER BY result_rank) AS docs FROM listed GROUP BY ALL) USING (source, block_no)
GROUP BY event_date, search_id HAVING source_count > 1
