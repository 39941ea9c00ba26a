SELECT source, event, ts, search_id, result_count FROM outcomes s
WHERE NOT EXISTS (
  FROM opens o WHERE o.source = s.source AND o.search_id = s.search_id AND o.ts BETWEEN s.ts AND s.ts + INTERVAL 1800 SECONDS
)
