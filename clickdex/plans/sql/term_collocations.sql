WITH pairs AS (
  SELECT one.term AS first_term, two.term AS second_term, count(*) AS pair_count
  FROM tokens AS one JOIN tokens AS two ON one.file_path = two.file_path AND two.token_pos = one.token_pos + 1
  GROUP BY ALL
)
SELECT *, ln(pair_count * sum(pair_count) OVER () / (
            sum(pair_count) OVER (PARTITION BY first_term) * sum(pair_count) OVER (PARTITION BY second_term))) AS pmi
FROM pairs QUALIFY pair_count >= 5
