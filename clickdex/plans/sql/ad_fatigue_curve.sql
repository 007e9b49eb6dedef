SELECT exposure_no, count(*) AS impressions, count(*) FILTER (clicks > 0) AS clicked,
       clicked / impressions AS clicked_share
FROM (SELECT clicks, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, impression_id) AS exposure_no
      FROM kept WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY exposure_no
