WITH orphans AS (
  SELECT row_number() OVER () AS row_id, impression_id, user_id, ts
  FROM valid_clicks ANTI JOIN kept USING (impression_id)
)
SELECT orphans.impression_id AS orphan_id, orphans.user_id, orphans.ts AS click_ts,
       kept.impression_id AS matched_id, kept.referrer, kept.ad_id
FROM orphans LEFT JOIN kept ON kept.user_id = orphans.user_id AND orphans.ts - kept.ts BETWEEN 0 AND 1800000
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY kept.ts DESC, kept.impression_id DESC) = 1
