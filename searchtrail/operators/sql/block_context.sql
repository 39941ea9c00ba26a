SELECT source, block_no, event, ts, event_date, search_id,
  coalesce(doc_ids, []) AS doc_ids, coalesce(end_doc_ids, []) AS end_doc_ids, bad_ts
FROM blocks LEFT JOIN block_docs USING (source, block_no)
