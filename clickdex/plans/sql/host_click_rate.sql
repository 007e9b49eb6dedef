WITH lowered AS (
  SELECT *, translate(trim(referrer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS url FROM kept
), cut AS (
  SELECT *, regexp_extract(regexp_replace(url, '^https?://', ''), '^[^/?#:]*') AS site FROM lowered
)
SELECT *, clicks / (clicks + unclicked) AS rate
FROM (SELECT nullif(regexp_replace(site, '^www\.', ''), '') AS host, count(DISTINCT referrer) AS spellings,
             count(*) AS impressions, sum(clicks)::BIGINT AS clicks, count(*) FILTER (clicks = 0) AS unclicked
      FROM cut GROUP BY ALL)
