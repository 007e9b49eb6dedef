SELECT doc, file_count, byte_count, coalesce(line_count, 0) AS line_count, coalesce(token_count, 0) AS token_count,
       coalesce(term_count, 0) AS term_count, coalesce(longest_line, 0) AS longest_line
FROM (SELECT doc, count(*) AS file_count, sum(strlen(file_text))::BIGINT AS byte_count FROM files GROUP BY doc)
LEFT JOIN (SELECT doc, count(*) AS line_count, max(strlen(line_text)) AS longest_line FROM file_lines GROUP BY doc)
  USING (doc)
LEFT JOIN (SELECT doc, count(*) AS token_count, count(DISTINCT term) AS term_count FROM tokens GROUP BY doc)
  USING (doc)
