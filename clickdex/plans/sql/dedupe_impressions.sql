SELECT impression_id, kept.referrer, kept.ad_id, count(*) AS copies,
       count(DISTINCT (copy.referrer, copy.ad_id)) AS variants
FROM kept JOIN valid_impressions AS copy USING (impression_id) GROUP BY ALL
