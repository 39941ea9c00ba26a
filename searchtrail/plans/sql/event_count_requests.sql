SELECT request_id, event, doc_id, coalesce(mention_count, 0) AS mention_count
FROM count_requests JOIN event_words ON event = event_name JOIN requested USING (request_id)
LEFT JOIN token_counts USING (event, doc_id)
