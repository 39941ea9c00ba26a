SELECT doc_id, count(*) AS asked_count, count(opened) AS returned_count, count(*) FILTER (opened) AS opened_count
FROM (SELECT DISTINCT source, block_no, token AS doc_id FROM block_tokens WHERE has_tail AND is_doc AND NOT in_tail)
SEMI JOIN searches USING (source, block_no)
LEFT JOIN results USING (source, block_no, doc_id) GROUP BY ALL
