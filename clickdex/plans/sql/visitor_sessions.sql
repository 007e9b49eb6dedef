WITH gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, impression_id) AS gap
  FROM kept WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, 1 + count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts, impression_id) AS session_no
  FROM gaps
)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       first(referrer ORDER BY ts, impression_id) AS entry_referrer,
       count(*) AS impressions, sum(clicks)::BIGINT AS clicks
FROM numbered GROUP BY user_id, session_no
