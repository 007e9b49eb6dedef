SELECT referrer, next_referrer, count(*) AS moves
FROM (SELECT referrer, lead(referrer) OVER (PARTITION BY user_id ORDER BY ts, impression_id) AS next_referrer
      FROM kept WHERE referrer IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL)
WHERE referrer <> next_referrer GROUP BY ALL
