SELECT event, doc_id, coalesce(mention_count, 0) AS mention_count
FROM (SELECT unnest(['QS', 'CARD_SEARCH_START', 'DOC_OPEN']) AS event, doc_id FROM watched)
LEFT JOIN token_counts USING (event, doc_id)
