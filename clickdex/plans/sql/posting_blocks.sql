WITH numbers AS (
  SELECT doc, row_number() OVER (ORDER BY doc) AS doc_no FROM (SELECT DISTINCT doc FROM files)
), blocked AS (
  SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_no) + 127) // 128 AS block_no
  FROM postings JOIN numbers USING (doc)
), gapped AS (
  SELECT *, coalesce(doc_no - lag(doc_no) OVER (PARTITION BY term, block_no ORDER BY doc_no), 0) AS gap FROM blocked
)
SELECT term, block_no, min(doc_no) AS first_doc_no, max(doc_no) AS last_doc_no,
       list(gap ORDER BY doc_no) AS gaps, list(occurrences ORDER BY doc_no) AS counts
FROM gapped GROUP BY term, block_no
