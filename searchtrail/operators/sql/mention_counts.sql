SELECT event, doc_id, count(*) AS mention_count FROM mentions GROUP BY ALL
