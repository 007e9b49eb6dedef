SELECT impression_id, count(*) AS clicks, count(DISTINCT user_id) AS user_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM valid_clicks ANTI JOIN kept USING (impression_id) GROUP BY impression_id
