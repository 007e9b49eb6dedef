WITH RECURSIVE uses AS (
  SELECT user_id, ip, count(*) AS clicks FROM valid_clicks WHERE user_id IS NOT NULL AND ip IS NOT NULL GROUP BY ALL
), anchored AS (
  SELECT user_id, min(user_id) OVER (PARTITION BY ip) AS anchor FROM uses
), links AS (
  SELECT user_id, anchor AS neighbour FROM anchored UNION SELECT anchor, user_id FROM anchored
), reached(user_id, origin) AS (
  SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id = min(neighbour)
  UNION
  SELECT neighbour, origin FROM reached JOIN links USING (user_id) WHERE neighbour > origin
), members AS (
  SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_users, (sum(clicks) OVER ring)::BIGINT AS ring_clicks
FROM members JOIN (SELECT user_id, sum(clicks) AS clicks FROM uses GROUP BY user_id) USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
