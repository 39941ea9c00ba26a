SELECT concat_ws(', ', event, doc_id, count(*)) AS report_line FROM mentions GROUP BY event, doc_id
