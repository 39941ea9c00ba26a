SELECT doc_id, count(*) AS open_count, count(dwell) AS measured_count, median(dwell)::DOUBLE AS median_seconds, max(dwell) AS max_seconds
FROM (
  SELECT doc_id, date_diff('second', o.ts, b.ts) AS dwell
  FROM opens o ASOF LEFT JOIN blocks b ON o.source = b.source AND o.session_no = b.session_no AND o.ts < b.ts
) GROUP BY ALL
