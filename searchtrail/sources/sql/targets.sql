-- The standing targets, and the targets of every request.
watched AS (
  SELECT DISTINCT regexp_replace(entry, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS doc_id FROM watch_list WHERE doc_id <> ''
),
request_entries AS (
  SELECT request_id, entry, 'file' AS target_form
  FROM count_requests JOIN target_files ON target_arg = file_name
  UNION ALL
  SELECT request_id, unnest(string_split(target_arg, ',')), if(contains(target_arg, ','), 'list', 'single')
  FROM count_requests ANTI JOIN target_files ON target_arg = file_name
),
requested AS (
  SELECT DISTINCT request_id, regexp_replace(entry, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS doc_id, target_form
  FROM request_entries WHERE doc_id <> ''
)
