SELECT source, first_line_no, last_line_no, event, ts, search_id, coalesce(doc_ids, []) AS doc_ids
FROM blocks LEFT JOIN block_docs USING (source, block_no) WHERE complete
