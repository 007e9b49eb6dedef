SELECT kept.ad_id AS shown_ad_id, click.ad_id AS clicked_ad_id,
       count(*) AS clicks, count(DISTINCT impression_id) AS impressions
FROM kept JOIN valid_clicks AS click USING (impression_id)
WHERE click.ad_id IS NOT NULL AND click.ad_id IS DISTINCT FROM kept.ad_id
GROUP BY ALL
