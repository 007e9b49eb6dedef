WITH complete AS (
  SELECT search_id, doc, sum(occurrences)::BIGINT AS hits
  FROM search_terms JOIN postings USING (term) GROUP BY search_id, doc HAVING count(*) = max(term_count)
), barred AS (
  SELECT search_id, doc FROM (SELECT search_id, unnest(excluded) AS term FROM searches) JOIN postings USING (term)
)
SELECT * FROM complete ANTI JOIN barred USING (search_id, doc)
