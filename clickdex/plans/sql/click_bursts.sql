WITH windows AS (
  SELECT user_id, count(*) OVER (PARTITION BY user_id) AS clicks,
         count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS peak_clicks,
         ts AS peak_ts
  FROM (SELECT DISTINCT user_id, impression_id, ts FROM valid_clicks WHERE user_id IS NOT NULL AND ts IS NOT NULL)
)
SELECT * FROM windows WHERE peak_clicks >= 10
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_clicks DESC, peak_ts) = 1
