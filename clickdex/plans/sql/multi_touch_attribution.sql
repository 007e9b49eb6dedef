SELECT referrer, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = touches) AS last_touch,
       count(DISTINCT path) - last_touch AS assists, sum(1 / touches) AS shared_credit
FROM (SELECT c.impression_id AS path, t.referrer, count(*) OVER (PARTITION BY path) AS touches,
             row_number() OVER (PARTITION BY path ORDER BY t.ts, t.impression_id) AS place
      FROM kept c JOIN kept t USING (user_id, ad_id)
      WHERE c.clicks > 0 AND c.ts - t.ts <= 7 * 86400000
        AND (t.ts < c.ts OR t.ts = c.ts AND t.impression_id <= c.impression_id)
      UNION ALL
      SELECT impression_id, referrer, 1, 1 FROM kept
      WHERE clicks > 0 AND (user_id IS NULL OR ad_id IS NULL OR ts IS NULL))
GROUP BY referrer
