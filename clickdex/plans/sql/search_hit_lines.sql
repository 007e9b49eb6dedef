SELECT search_id, file_path, line_no, byte_offset, line_text
FROM (SELECT *, unnest(regexp_extract_all(line_text, '[^ \t\n\r\f]+')) AS term FROM shipped_lines)
JOIN search_terms USING (term)
GROUP BY search_id, file_path, line_no, byte_offset, line_text HAVING count(DISTINCT term) = max(term_count)
