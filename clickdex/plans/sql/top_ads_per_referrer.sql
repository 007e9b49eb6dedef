WITH pairs AS (
  SELECT referrer, ad_id, count(*) AS impressions, count(*) FILTER (clicks > 0) AS clicked, 1.96::DOUBLE AS z
  FROM kept WHERE referrer IS NOT NULL AND ad_id IS NOT NULL GROUP BY referrer, ad_id
), scored AS (
  SELECT *, (clicked + z * z / 2 - z * sqrt(clicked * (impressions - clicked) / impressions + z * z / 4))
              / (impressions + z * z) AS score
  FROM pairs WHERE clicked > 0
)
SELECT referrer, (row_number() OVER (PARTITION BY referrer ORDER BY round(score, 9) DESC, ad_id))::INT AS place,
       ad_id, impressions, clicked, score
FROM scored QUALIFY place <= 3
