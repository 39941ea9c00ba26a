SELECT concat_ws(', ', strftime(event_date, '%d.%m.%Y'), search_id, doc_id, open_count) AS report_line
FROM matched_counts WHERE event = 'QS'
