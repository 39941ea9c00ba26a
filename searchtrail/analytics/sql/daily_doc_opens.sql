WITH traced AS (
  SELECT o.source, o.ts, event_date, search_id, doc_id, bool_or(s.event = 'QS') AS quick, bool_or(s.event = 'CARD_SEARCH_START') AS card
  FROM opens o JOIN mentions s USING (event_date, search_id, doc_id) GROUP BY ALL
)
SELECT event_date, doc_id, count(*) AS open_count, count(*) FILTER (quick) AS quick_opens,
  count(*) FILTER (card) AS card_opens, count(*) FILTER (NOT quick AND NOT card) AS unmatched_opens
FROM traced GROUP BY ALL
