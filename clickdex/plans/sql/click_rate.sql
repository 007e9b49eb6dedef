SELECT *, clicks / (clicks + unclicked) AS rate
FROM (SELECT referrer, ad_id, sum(clicks)::BIGINT AS clicks, count(*) FILTER (clicks = 0) AS unclicked
      FROM attributed GROUP BY referrer, ad_id)
