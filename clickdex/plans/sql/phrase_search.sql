WITH phrase_words AS (
  SELECT search_id, len(words) AS word_count, unnest(words) AS term, generate_subscripts(words, 1) AS word_no
  FROM searches
), matches AS (
  SELECT search_id, file_path, token_pos - word_no + 1 AS start_pos
  FROM phrase_words JOIN tokens USING (term)
  GROUP BY search_id, file_path, start_pos HAVING count(*) = max(word_count)
)
SELECT search_id, file_path, count(*) AS match_count, min(start_pos) AS first_pos FROM matches GROUP BY ALL
