-- Lines with their tokens and fields.
tokenized AS (
  SELECT *, regexp_extract_all(coalesce(line, ''), '\{[^}]*\}|\[[^\]]*\]|<[^>]*>|\([^)]*\)|"[^"]*"|''[^'']*''|[^\t-\r ]+') AS tokens
  FROM lines
),
labelled AS (
  SELECT *,
    [t FOR t IN tokens IF t IN ('QS', 'CARD_SEARCH_START', 'CARD_SEARCH_END', 'DOC_OPEN', 'SESSION_START', 'SESSION_END')][1] AS marker,
    [t FOR t IN tokens IF length(t) >= 4 AND regexp_full_match(t, '-?\d+')][1] AS search_id,
    [t FOR t IN tokens IF regexp_full_match(t, '[A-Za-z][A-Za-z0-9_]*_\d+')] AS doc_ids,
    [t FOR t IN tokens IF regexp_matches(t, '^(\d\d[./-]\d\d[./-]\d{4}[_T]|\d{4}[./-]\d\d[./-]\d\d[_T]|[A-Za-z]+,_\d)')][1] AS raw_ts
  FROM tokenized
),
fields AS (
  SELECT * EXCLUDE (bare, parsed), if(year(parsed) >= 1, parsed, NULL) AS ts
  FROM (
    SELECT *, regexp_replace(raw_ts, '(Z|_?[+-]\d\d:?\d\d)$', '') AS bare, CASE
      WHEN regexp_full_match(bare, '\d\d[./-]\d\d[./-]\d{4}[_T]\d\d:\d\d:\d\d')
        THEN try_strptime(translate(bare, './T', '--_'), '%d-%m-%Y_%H:%M:%S')
      WHEN regexp_full_match(bare, '\d{4}[./-]\d\d[./-]\d\d[_T]\d\d:\d\d(:\d\d)?')
        THEN try_strptime(translate(bare, './T', '--_'), ['%Y-%m-%d_%H:%M:%S', '%Y-%m-%d_%H:%M'])
      WHEN regexp_full_match(bare, '[A-Za-z]+,_\d\d?_(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)_\d{4}_\d\d:\d\d:\d\d')
        THEN try_strptime(split_part(bare, ',_', 2), '%d_%b_%Y_%H:%M:%S')
      END AS parsed
    FROM labelled
  )
),
numbered AS (
  SELECT *,
    count(*) FILTER (marker <> 'CARD_SEARCH_END') OVER so_far AS block_no,
    count(*) FILTER (marker = 'SESSION_START') OVER so_far AS session_no
  FROM fields WINDOW so_far AS (PARTITION BY source ORDER BY line_no)
),
placed AS (
  SELECT *,
    if(block_no > 0, first(marker) OVER in_block, NULL) AS event,
    count(*) FILTER (marker = 'CARD_SEARCH_END') OVER in_block > 0 AND first(marker) OVER in_block IS NOT DISTINCT FROM 'CARD_SEARCH_START' AS in_tail
  FROM numbered WINDOW in_block AS (PARTITION BY source, block_no ORDER BY line_no)
),
-- Blocks and what stands in them.
blocks AS (
  SELECT *, ts::DATE AS event_date,
    coalesce(event IN ('QS', 'CARD_SEARCH_START', 'DOC_OPEN'), false) AND ts IS NOT NULL AND search_id IS NOT NULL AND NOT bad_ts AS complete
  FROM (
    SELECT source, block_no, session_no, event,
      arg_min(ts, line_no) AS ts, arg_min(search_id, line_no) AS search_id,
      bool_or(raw_ts IS NOT NULL AND ts IS NULL) AS bad_ts, bool_or(in_tail) AS has_tail,
      min(line_no) AS first_line_no, max(line_no) AS last_line_no, arg_min(tokens, line_no) AS first_tokens
    FROM placed GROUP BY ALL
  )
),
block_tokens AS (
  SELECT b.* EXCLUDE (first_tokens), line_no, in_tail, pos, token, regexp_full_match(token, '[A-Za-z][A-Za-z0-9_]*_\d+') AS is_doc
  FROM (SELECT source, block_no, line_no, in_tail, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token FROM placed)
  JOIN blocks b USING (source, block_no)
),
block_docs AS (
  SELECT source, block_no, list(token ORDER BY place) AS doc_ids,
    list(token ORDER BY tail_place) FILTER (tail_place IS NOT NULL) AS end_doc_ids
  FROM (
    SELECT source, block_no, token, min([line_no, pos]) AS place, min([line_no, pos]) FILTER (in_tail) AS tail_place
    FROM block_tokens WHERE is_doc GROUP BY ALL
  ) GROUP BY ALL
),
token_counts AS (
  SELECT event, token AS doc_id, count(DISTINCT (source, ts, search_id)) AS mention_count
  FROM (
    SELECT source, ts, search_id, token, unnest(if(in_tail, [event, 'CARD_SEARCH_END'], [event])) AS event
    FROM block_tokens WHERE complete
  ) GROUP BY ALL
),
-- Mentions, opens, searches and results.
mentions AS (
  SELECT source, event, ts, event_date, search_id, token AS doc_id, count(*) AS occurrences,
    min([line_no, pos]) AS place, min(session_no) AS session_no
  FROM block_tokens WHERE complete AND is_doc GROUP BY ALL
),
opens AS (FROM mentions WHERE event = 'DOC_OPEN'),
matched_counts AS (
  SELECT s.event, event_date, search_id, doc_id, count(*) AS open_count
  FROM opens JOIN (SELECT DISTINCT event, event_date, search_id, doc_id FROM mentions WHERE event <> 'DOC_OPEN') s
    USING (event_date, search_id, doc_id)
  GROUP BY ALL
),
searches AS (
  SELECT source, block_no, session_no, event, ts, event_date, search_id, has_tail, first_line_no,
    if(event = 'QS', nullif(trim(regexp_replace(
      lower([t FOR t IN first_tokens IF t LIKE '{%}'][1][2:-2]), '[\t-\r ]+', ' ', 'g'), ' '), ''), NULL) AS query_text
  FROM blocks WHERE complete AND event <> 'DOC_OPEN'
  QUALIFY row_number() OVER (PARTITION BY source, event, ts, search_id ORDER BY block_no) = 1
),
listed AS (
  SELECT source, block_no, token AS doc_id,
    (row_number() OVER (PARTITION BY source, block_no ORDER BY min([line_no, pos])))::INT AS result_rank
  FROM block_tokens WHERE is_doc AND (event = 'QS' OR in_tail) GROUP BY source, block_no, token
),
results AS (
  SELECT s.*, l.doc_id, result_rank, count(o.ts) > 0 AS opened,
    min(date_diff('second', s.ts, o.ts)) FILTER (o.ts >= s.ts) AS seconds_to_open
  FROM searches s JOIN listed l USING (source, block_no)
  LEFT JOIN opens o ON (o.event_date, o.search_id, o.doc_id) = (s.event_date, s.search_id, l.doc_id)
  GROUP BY ALL
),
outcomes AS (
  SELECT s.*, count(doc_id) AS result_count, count(*) FILTER (opened) AS opened_count,
    min(result_rank) FILTER (opened) AS best_rank, min(seconds_to_open) AS seconds_to_open
  FROM searches s LEFT JOIN results USING (source, block_no) GROUP BY ALL
),
-- The moves of a reader from one opened document to another.
steps AS (
  SELECT doc_id AS from_doc, lead(doc_id) OVER (PARTITION BY source, session_no ORDER BY place) AS to_doc
  FROM opens QUALIFY from_doc <> to_doc
)
