files AS (
  SELECT file_path, string_split(file_path, '/')[-1] AS doc, coalesce(file_text, '') AS file_text
  FROM corpus_files WHERE left(doc, 1) NOT IN ('_', '.')
),
tokens AS (
  SELECT file_path, doc, unnest(words) AS term, generate_subscripts(words, 1) AS token_pos
  FROM (SELECT file_path, doc, regexp_extract_all(file_text, '[^ \t\n\r\f]+') AS words FROM files)
),
postings AS (SELECT term, doc, count(*) AS occurrences FROM tokens GROUP BY ALL),
vocabulary AS (SELECT term, sum(occurrences)::BIGINT AS occurrences, count(*) AS docs FROM postings GROUP BY ALL),
-- The postings once the last change to each path has been made.
changed_postings AS (
  SELECT term, doc, count(*) AS occurrences
  FROM (SELECT string_split(file_path, '/')[-1] AS doc,
               unnest(regexp_extract_all(file_text, '[^ \t\n\r\f]+')) AS term
        FROM (SELECT file_path, file_text FROM corpus_files ANTI JOIN corpus_changes USING (file_path)
              UNION ALL
              SELECT file_path, if(change_kind = 'delete', NULL, file_text) FROM corpus_changes
              QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY change_id DESC) = 1))
  WHERE left(doc, 1) NOT IN ('_', '.')
  GROUP BY ALL
),
file_lines AS (
  SELECT file_path, doc, line_no, rtrim(line, chr(13) || chr(10)) AS line_text,
         (sum(strlen(line)) OVER (PARTITION BY file_path ORDER BY line_no) - strlen(line))::BIGINT AS byte_offset
  FROM (SELECT file_path, doc, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_extract_all(file_text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines FROM files))
),
shipped_lines AS (
  SELECT *, (sum(bytes) OVER (PARTITION BY file_path ORDER BY line_no) - bytes)::BIGINT AS byte_offset
  FROM (SELECT DISTINCT file_path, line_no, line_text, strlen(line_text) + coalesce(strlen(line_end), 0) AS bytes
        FROM text_lines)
),
searches AS (
  SELECT search_id, regexp_extract_all(coalesce(query_text, ''), '[^ \t\n\r\f]+') AS words,
         regexp_extract_all(coalesce(exclude_text, ''), '[^ \t\n\r\f]+') AS excluded
  FROM saved_searches
),
search_terms AS (
  SELECT search_id, len(list_distinct(words)) AS term_count, unnest(list_distinct(words)) AS term FROM searches
)
