SELECT user_id, list_sort(list(DISTINCT log_file)) AS log_files, count(*) AS record_count,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM records WHERE user_id IS NOT NULL GROUP BY user_id
