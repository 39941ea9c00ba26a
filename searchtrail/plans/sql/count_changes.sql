SELECT event_date, search_id, doc_id, coalesce(o.open_count, 0) AS old_count, coalesce(n.open_count, 0) AS new_count
FROM old_counts o FULL JOIN new_counts n USING (event_date, search_id, doc_id)
