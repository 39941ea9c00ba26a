SELECT *, ts IS NOT NULL AND search_id IS NOT NULL AS repaired
FROM (
  SELECT source, block_no, doc_id,
    coalesce(if(bad_ts, NULL, own_ts), (
      SELECT arg_max(b.ts, b.block_no) FROM blocks b
      WHERE complete AND b.source = o.source AND b.session_no = o.session_no AND b.block_no < o.block_no)) AS ts,
    coalesce(own_id, (
      SELECT arg_max(r.search_id, r.block_no) FROM results r
      WHERE r.doc_id = o.doc_id AND r.source = o.source AND r.session_no = o.session_no AND r.block_no < o.block_no)) AS search_id
  FROM (
    SELECT DISTINCT source, session_no, block_no, token AS doc_id, bad_ts, ts AS own_ts, search_id AS own_id
    FROM block_tokens WHERE event = 'DOC_OPEN' AND NOT complete AND is_doc
  ) o
)
