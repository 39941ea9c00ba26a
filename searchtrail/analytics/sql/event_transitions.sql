SELECT from_event, to_event, count(*) AS transition_count, count(DISTINCT (source, session_no)) AS session_count,
  count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM (
  SELECT source, session_no, event AS from_event, lead(event, 1, 'NONE') OVER (PARTITION BY source, session_no ORDER BY block_no) AS to_event
  FROM blocks WHERE block_no > 0
) GROUP BY from_event, to_event
