SELECT search_date, search_id, doc_id, count(*) AS open_count, count(*) FILTER (open_date > search_date) AS next_day_opens
FROM (
  SELECT o.source, o.ts, o.event_date AS open_date, search_id, doc_id, max(s.event_date) AS search_date
  FROM opens o JOIN mentions s USING (search_id, doc_id)
  WHERE s.event = 'QS' AND s.ts BETWEEN o.ts - INTERVAL 24 HOURS AND o.ts GROUP BY ALL
) GROUP BY ALL
