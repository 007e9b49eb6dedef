WITH timed AS (
  SELECT impression_id, click.ts, coalesce(click.ts - kept.ts BETWEEN 0 AND 1800000, false) AS inside
  FROM kept JOIN valid_clicks AS click USING (impression_id)
), sorted AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY impression_id, inside ORDER BY ts) <= 10000, false) AS is_double
  FROM timed
), per_impression AS (
  SELECT impression_id, ad_id, count(*) FILTER (inside AND NOT is_double) AS counted,
         count(*) FILTER (inside AND is_double) AS doubles, count(*) FILTER (NOT inside) AS outside
  FROM kept LEFT JOIN sorted USING (impression_id) GROUP BY ALL
)
SELECT *, counted_clicks / (counted_clicks + unclicked) AS rate
FROM (SELECT ad_id, count(*) AS impressions, sum(counted)::BIGINT AS counted_clicks,
             sum(doubles)::BIGINT AS double_clicks, sum(outside)::BIGINT AS outside_clicks,
             count(*) FILTER (counted = 0) AS unclicked
      FROM per_impression GROUP BY ad_id)
