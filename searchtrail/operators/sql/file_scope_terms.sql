-- The legacy rule: per source and event word, the lines with any event word from that word's first line on.
event_words AS (SELECT unnest(['QS', 'CARD_SEARCH_START', 'CARD_SEARCH_END', 'DOC_OPEN']) AS event),
kept_lines AS (
  SELECT f.*, event
  FROM fields f
  JOIN (SELECT source, event, min(line_no) AS start_no FROM fields JOIN event_words ON list_contains(tokens, event) GROUP BY ALL)
    USING (source)
  WHERE line_no >= start_no AND list_has_any(tokens, (SELECT list(event) FROM event_words))
),
file_mentions AS (
  SELECT DISTINCT * FROM (
    SELECT source, event, arg_min(ts, line_no)::DATE AS event_date, arg_min(search_id, line_no) AS search_id,
      unnest(flatten(list(tokens))) AS doc_id
    FROM kept_lines GROUP BY source, event
  ) WHERE event_date IS NOT NULL AND search_id IS NOT NULL AND regexp_full_match(doc_id, '[A-Za-z0-9_]+\d_+\d+')
),
file_counts AS (
  SELECT event_date, search_id, doc_id, count(*) AS open_count
  FROM file_mentions s JOIN file_mentions o USING (event_date, search_id, doc_id)
  WHERE s.event = 'QS' AND o.event = 'DOC_OPEN' GROUP BY ALL
)
