WITH returned AS (FROM mentions WHERE event <> 'DOC_OPEN')
SELECT source, ts, search_id, doc_id, CASE
  WHEN EXISTS (FROM returned r WHERE r.search_id = o.search_id AND r.doc_id = o.doc_id) THEN 'other_day'
  WHEN EXISTS (FROM searches s WHERE s.search_id = o.search_id AND s.event_date = o.event_date) THEN 'not_returned'
  ELSE 'unknown_search' END AS reason
FROM opens o ANTI JOIN returned USING (event_date, search_id, doc_id)
