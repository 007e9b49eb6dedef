WITH daily AS (
  SELECT ad_id, event_day, count(*) AS impressions, sum(clicks)::BIGINT AS clicks,
         count(*) FILTER (clicks = 0) AS unclicked
  FROM kept WHERE ts IS NOT NULL GROUP BY ad_id, event_day
)
SELECT *, clicks / (clicks + unclicked) AS rate,
       sum(clicks) OVER last_week / sum(clicks + unclicked) OVER last_week AS week_rate
FROM daily
WINDOW last_week AS (PARTITION BY ad_id ORDER BY event_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
