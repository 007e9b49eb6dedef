WITH rare AS (
  SELECT term, doc FROM postings JOIN vocabulary USING (term) WHERE docs <= 50
), shared AS (
  SELECT one.doc, other.doc AS related_doc, count(*) AS shared_terms
  FROM rare AS one JOIN rare AS other ON one.term = other.term AND one.doc <> other.doc GROUP BY ALL
)
SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY shared_terms DESC, related_doc))::INT AS place,
       related_doc, shared_terms
FROM shared QUALIFY place <= 5
