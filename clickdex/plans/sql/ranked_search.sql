WITH lengths AS (
  SELECT doc, count(*) / avg(count(*)) OVER () AS relative_length, count(*) OVER () AS doc_count
  FROM tokens GROUP BY doc
), scores AS (
  SELECT search_id, doc,
         sum(ln(1 + (doc_count - docs + 0.5) / (docs + 0.5)) * 2.2 * postings.occurrences
             / (postings.occurrences + 1.2 * (0.25 + 0.75 * relative_length))) AS score
  FROM search_terms JOIN postings USING (term) JOIN vocabulary USING (term) JOIN lengths USING (doc)
  GROUP BY search_id, doc
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc))::INT AS place,
       doc, score
FROM scores QUALIFY place <= 10
