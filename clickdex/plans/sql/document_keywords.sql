WITH scored AS (
  SELECT doc, term, postings.occurrences, docs,
         postings.occurrences * ln((SELECT count(DISTINCT doc) FROM postings) / docs) AS score
  FROM postings JOIN vocabulary USING (term)
)
SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY round(score, 9) DESC, term))::INT AS place,
       term, occurrences, docs, score
FROM scored QUALIFY place <= 5
