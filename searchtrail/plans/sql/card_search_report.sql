SELECT * EXCLUDE (event),
  row_number() OVER (ORDER BY event_date, search_id, doc_id) AS report_pos,
  concat_ws(', ', strftime(event_date, '%d.%m.%Y'), search_id, doc_id, open_count) AS report_line
FROM matched_counts WHERE event = 'CARD_SEARCH_START'
