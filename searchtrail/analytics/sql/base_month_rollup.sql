SELECT coalesce(base, '*') AS doc_base, coalesce(period, '*') AS event_month,
  count(*) FILTER (event = 'QS') AS quick_mentions, count(*) FILTER (event = 'CARD_SEARCH_START') AS card_mentions,
  count(*) FILTER (event = 'DOC_OPEN') AS open_count, count(DISTINCT doc_id) FILTER (event = 'DOC_OPEN') AS opened_docs
FROM (SELECT *, regexp_replace(doc_id, '_+\d+$', '') AS base, strftime(event_date, '%Y-%m') AS period FROM mentions)
GROUP BY CUBE (base, period) HAVING count(*) > 0
