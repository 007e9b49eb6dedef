SELECT term, part, string_agg(doc || ' ', '' ORDER BY doc) AS postings_text
FROM (
    SELECT term, doc, ((sum(strlen(doc) + 1) OVER so_far - strlen(doc) - 1) // 16777216)::BIGINT AS part
    FROM tokens
    WINDOW so_far AS (PARTITION BY term ORDER BY doc ROWS UNBOUNDED PRECEDING))
GROUP BY term, part
