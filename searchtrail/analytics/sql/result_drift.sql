WITH monthly AS (
  SELECT s.query_text, date_trunc('month', s.event_date) AS period, list_distinct(list(doc_id)) AS docs
  FROM searches s LEFT JOIN listed USING (source, block_no) GROUP BY ALL
)
SELECT b.query_text, strftime(b.period, '%Y-%m') AS event_month, len(list_intersect(a.docs, b.docs)) AS kept_docs,
  len(b.docs) - kept_docs AS added_docs, len(a.docs) - kept_docs AS dropped_docs,
  kept_docs / nullif(kept_docs + added_docs + dropped_docs, 0) AS overlap
FROM monthly a JOIN monthly b ON a.query_text = b.query_text AND a.period + INTERVAL 1 MONTH = b.period
