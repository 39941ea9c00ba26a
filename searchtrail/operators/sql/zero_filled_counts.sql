SELECT event, doc_id, coalesce(mention_count, 0) AS mention_count
FROM (SELECT unnest((SELECT list(event) FROM event_words)) AS event, doc_id FROM watched)
LEFT JOIN token_counts USING (event, doc_id)
