WITH hits AS (
  SELECT search_id, file_path, term, token_pos FROM search_terms JOIN tokens USING (term) WHERE term_count > 1
), needs AS (
  SELECT search_id, file_path, token_pos AS start_pos, search_terms.term, term_count
  FROM hits JOIN search_terms USING (search_id)
), passages AS (
  SELECT needs.search_id, needs.file_path, max(token_pos) - start_pos + 1 AS span_tokens, start_pos
  FROM needs ASOF JOIN hits
    ON needs.search_id = hits.search_id AND needs.file_path = hits.file_path AND needs.term = hits.term
   AND start_pos <= token_pos
  GROUP BY needs.search_id, needs.file_path, start_pos HAVING count(*) = max(term_count)
)
SELECT * FROM passages
QUALIFY row_number() OVER (PARTITION BY search_id, file_path ORDER BY span_tokens, start_pos) = 1
