-- The three line tables: as shipped, as delivered in files, and the former overridden by the latter.
table_lines AS (SELECT DISTINCT source, line_no, line FROM log_lines),
current_files AS (
  FROM log_files WHERE content IS NOT NULL AND source[1] NOT IN ('_', '.')
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY modified_at DESC, delivery_id DESC) = 1
),
-- In hexadecimal: runs of ASCII, then whole or cut-off sequences of two to four bytes, then any stray byte.
file_texts AS (
  SELECT source, array_to_string(list_transform(
    regexp_extract_all(hex(content), '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
      || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
    lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '') AS text
  FROM current_files
),
file_lines AS (
  SELECT source, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
  FROM (
    SELECT source, regexp_split_to_array(regexp_replace(text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS cut,
           if(cut[-1] = '', cut[:-2], cut) AS pieces
    FROM file_texts
  )
),
merged_lines AS (FROM table_lines ANTI JOIN current_files USING (source) UNION ALL FROM file_lines)
