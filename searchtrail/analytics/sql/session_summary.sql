SELECT source, session_no, line_count, started_at, ended_at, date_diff('second', started_at, ended_at) AS duration_seconds,
  coalesce(quick, 0) AS quick_searches, coalesce(card, 0) AS card_searches, coalesce(opened, 0) AS open_count, has_end
FROM (SELECT source, session_no, count(*) AS line_count, count(*) FILTER (marker = 'SESSION_END') > 0 AS has_end FROM placed GROUP BY ALL)
JOIN (SELECT source, session_no, min(ts) AS started_at, max(ts) AS ended_at FROM blocks GROUP BY ALL) USING (source, session_no)
LEFT JOIN (SELECT source, session_no, count(*) FILTER (event = 'QS') AS quick, count(*) FILTER (event <> 'QS') AS card FROM searches GROUP BY ALL)
  USING (source, session_no)
LEFT JOIN (SELECT source, session_no, count(*) AS opened FROM opens GROUP BY ALL) USING (source, session_no)
