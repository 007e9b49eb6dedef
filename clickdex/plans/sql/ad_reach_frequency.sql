SELECT ad_id, sum(seen)::BIGINT AS impressions, count(*) AS reach, count(*) FILTER (seen >= 3) AS reach_3_plus,
       count(*) FILTER (clicks > 0) AS clicking_users, impressions / reach AS mean_frequency, max(seen) AS max_frequency
FROM (SELECT ad_id, user_id, count(*) AS seen, sum(clicks) AS clicks FROM kept WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY ad_id
