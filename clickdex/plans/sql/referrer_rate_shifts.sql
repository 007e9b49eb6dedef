WITH daily AS (
  SELECT referrer, event_day, count(*) AS impressions, count(*) FILTER (clicks > 0) AS clicked
  FROM kept WHERE referrer IS NOT NULL AND ts IS NOT NULL GROUP BY referrer, event_day
), based AS (
  SELECT today.*, sum(base.impressions)::BIGINT AS base_impressions, sum(base.clicked)::BIGINT AS base_clicked
  FROM daily AS today JOIN daily AS base
    ON base.referrer = today.referrer AND today.event_day - base.event_day BETWEEN 1 AND 7
  GROUP BY ALL HAVING base_impressions >= 30
), pooled AS (
  SELECT *, (clicked + base_clicked) / (impressions + base_impressions) AS p FROM based
)
SELECT * EXCLUDE (p),
       if(p IN (0, 1), 0.0, (clicked / impressions - base_clicked / base_impressions)
                              / sqrt(p * (1 - p) * (1 / impressions + 1 / base_impressions))) AS z_score,
       round(abs(z_score), 6) >= 3 AS shifted
FROM pooled
