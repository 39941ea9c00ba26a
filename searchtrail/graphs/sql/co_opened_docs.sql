WITH visits AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS sessions FROM (SELECT DISTINCT source, session_no, doc_id FROM opens))
SELECT a.doc_id, b.doc_id AS other_doc_id,
  (row_number() OVER (PARTITION BY a.doc_id ORDER BY count(*) DESC, b.doc_id))::INT AS list_pos,
  count(*) AS shared_sessions, count(*) / sqrt(a.sessions * b.sessions) AS similarity
FROM visits a JOIN visits b USING (source, session_no) WHERE a.doc_id <> b.doc_id
GROUP BY a.doc_id, b.doc_id, a.sessions, b.sessions HAVING count(*) >= 2 QUALIFY list_pos <= 10
