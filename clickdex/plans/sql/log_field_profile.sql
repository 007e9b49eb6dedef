WITH entries AS (
  SELECT is_impression, received_at, json_keys, json_values, unnest(list_distinct(json_keys)) AS json_key
  FROM records WHERE NOT malformed
)
SELECT if(is_impression, 'impression', 'click') AS record_kind, json_key,
       CASE coalesce(json_type(json_values[list_position(json_keys, json_key)]), 'NULL')
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS record_count, min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM entries GROUP BY ALL
