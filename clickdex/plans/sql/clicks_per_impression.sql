SELECT impression_id, count(*) AS clicks FROM valid_clicks GROUP BY impression_id
