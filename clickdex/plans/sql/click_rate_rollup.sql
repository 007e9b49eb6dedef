SELECT *, clicks / (clicks + unclicked) AS rate, (ids - unclicked) / ids AS clicked_share
FROM (SELECT ['pair', 'referrer', 'ad', 'all'][grouping(referrer, ad_id) + 1] AS grain, referrer, ad_id,
             count(*) AS ids, sum(clicks)::BIGINT AS clicks, count(*) FILTER (clicks = 0) AS unclicked
      FROM attributed GROUP BY CUBE (referrer, ad_id))
WHERE ids > 0
