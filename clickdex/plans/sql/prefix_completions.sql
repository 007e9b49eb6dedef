SELECT prefix_text, (row_number() OVER (PARTITION BY prefix_text ORDER BY docs DESC, term))::INT AS place, term, docs
FROM (SELECT DISTINCT unnest([left(term, 1), left(term, 2), left(term, 3), left(term, 4)]) AS prefix_text, term, docs
      FROM vocabulary)
QUALIFY place <= 5
