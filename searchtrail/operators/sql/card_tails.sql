SELECT source, block_no, 'CARD_SEARCH_END' AS event, ts, search_id, coalesce(end_doc_ids, []) AS doc_ids
FROM blocks LEFT JOIN block_docs USING (source, block_no) WHERE complete AND has_tail
