SELECT source, line_no, raw_ts,
  CASE WHEN regexp_matches(raw_ts, '^\d{4}') THEN 'year_first' WHEN regexp_matches(raw_ts, '^\d') THEN 'day_first' ELSE 'named' END AS layout,
  ts, ts::DATE AS event_date
FROM fields WHERE raw_ts IS NOT NULL
