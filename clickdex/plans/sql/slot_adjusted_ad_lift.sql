SELECT ad_id, count(*) AS impressions, count(*) FILTER (clicks > 0) AS clicked, sum(placement_share) AS expected,
       clicked / nullif(expected, 0) AS lift
FROM (SELECT *, avg((clicks > 0)::INT) OVER (PARTITION BY slot, device) AS placement_share FROM kept)
GROUP BY ad_id
