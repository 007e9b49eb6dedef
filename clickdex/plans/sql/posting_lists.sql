SELECT term, list(doc_id ORDER BY doc_id) AS postings, count(*) AS occurrences
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM documents)
GROUP BY term
