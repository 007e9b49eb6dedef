SELECT *, clicks / greatest(clicks + unclicked, 1) AS rate
FROM (SELECT ad_catalog.ad_id IS NOT NULL AS listed, advertiser_id, campaign_id, count(impression_id) AS impressions,
             coalesce(sum(clicks), 0)::BIGINT AS clicks, count(*) FILTER (clicks = 0) AS unclicked
      FROM kept FULL JOIN ad_catalog ON kept.ad_id = ad_catalog.ad_id GROUP BY ALL)
