WITH owners AS (
  FROM (
    SELECT DISTINCT event_date, search_id, source AS earlier_source, session_no AS earlier_session_no
    FROM blocks ANTI JOIN (FROM blocks WHERE event = 'SESSION_END') USING (source, session_no)
    WHERE complete AND event <> 'DOC_OPEN'
  ) QUALIFY count(*) OVER (PARTITION BY event_date, search_id) = 1
)
SELECT source, earlier_source, earlier_session_no, count(DISTINCT (event_date, search_id)) AS shared_searches
FROM blocks JOIN owners USING (event_date, search_id)
WHERE complete AND event = 'DOC_OPEN' AND session_no = 0 AND source <> earlier_source
GROUP BY source, earlier_source, earlier_session_no
QUALIFY row_number() OVER (PARTITION BY source ORDER BY shared_searches DESC, earlier_source, earlier_session_no) = 1
