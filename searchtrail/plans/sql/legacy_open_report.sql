SELECT *,
  row_number() OVER (ORDER BY strftime(event_date, '%d.%m.%Y'), search_id, doc_id) AS report_pos,
  concat_ws(', ', strftime(event_date, '%d.%m.%Y'), search_id, doc_id, open_count) AS report_line
FROM file_counts
