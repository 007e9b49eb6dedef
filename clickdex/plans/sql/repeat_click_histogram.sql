WITH histogram AS (SELECT clicks, count(*) AS impressions FROM kept GROUP BY clicks)
SELECT clicks, impressions, impressions / sum(impressions) OVER () AS impression_share,
       sum(clicks * impressions) OVER (ORDER BY clicks) / greatest(sum(clicks * impressions) OVER (), 1)
         AS cumulative_click_share
FROM histogram
