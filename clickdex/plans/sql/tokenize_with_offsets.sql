WITH pieces AS (
  SELECT file_path, doc, line_no, byte_offset, unnest(parts) AS term, generate_subscripts(parts, 1) AS part_no
  FROM (SELECT *, regexp_extract_all(line_text, '[ \t\f]+|[^ \t\f]+') AS parts FROM file_lines)
), placed AS (
  SELECT *, sum(strlen(term)) OVER (PARTITION BY file_path, line_no ORDER BY part_no) - strlen(term) AS indent
  FROM pieces
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no, part_no) AS token_pos,
       doc, term, line_no, (byte_offset + indent)::BIGINT AS byte_offset
FROM placed WHERE regexp_matches(term, '[^ \t\f]')
