SELECT event,
  (SELECT count(*) FROM blocks b WHERE b.event = w.event) AS block_count,
  (SELECT count(*) FROM blocks b WHERE b.event = w.event AND complete) AS complete_count,
  (SELECT count(*) FROM mentions m WHERE m.event = w.event) AS mention_count,
  event IN (SELECT event FROM mentions) AS present
FROM event_words w WHERE event <> 'CARD_SEARCH_END'
