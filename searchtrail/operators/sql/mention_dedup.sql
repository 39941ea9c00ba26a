SELECT source, event, ts, event_date, search_id, doc_id FROM mentions
