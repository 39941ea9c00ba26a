SELECT event_month, 'event_count' AS report,
  concat_ws(', ', 'CARD_SEARCH_START', doc_id, coalesce(mention_count, 0)) AS report_line
FROM (SELECT unnest((SELECT list(DISTINCT strftime(event_date, '%Y-%m')) FROM mentions)) AS event_month, doc_id FROM watched)
LEFT JOIN (
  SELECT strftime(event_date, '%Y-%m') AS event_month, doc_id, count(*) AS mention_count
  FROM mentions WHERE event = 'CARD_SEARCH_START' GROUP BY ALL
) USING (event_month, doc_id)
UNION ALL
SELECT strftime(event_date, '%Y-%m'), 'daily_opens',
  concat_ws(', ', strftime(event_date, '%d.%m.%Y'), search_id, doc_id, open_count)
FROM matched_counts WHERE event = 'QS'
