SELECT o.source, o.ts, event_date, search_id, doc_id, s.event AS search_event, bool_or(s.source = o.source) AS same_source
FROM opens o JOIN mentions s USING (event_date, search_id, doc_id)
WHERE s.event <> 'DOC_OPEN' GROUP BY ALL
