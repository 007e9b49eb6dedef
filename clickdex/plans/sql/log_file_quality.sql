SELECT source_log, log_file, count(*) AS line_count,
       count(*) FILTER (NOT malformed AND is_impression) AS impressions,
       count(*) FILTER (NOT malformed AND NOT is_impression) AS clicks,
       count(*) FILTER (malformed) AS malformed,
       count(*) - count(DISTINCT line_no) AS repeated,
       count(*) FILTER (NOT malformed AND ts IS NULL) AS untimed,
       count(*) FILTER (received_at > make_timestamp(ts * 1000) + INTERVAL 1 HOUR) AS late
FROM records GROUP BY source_log, log_file
