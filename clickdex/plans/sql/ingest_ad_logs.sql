SELECT received_at::DATE AS received_day,
       CASE WHEN NOT malformed THEN if(is_impression, 'impression', 'click')
            WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN is_object THEN 'no_id' ELSE 'not_json' END AS outcome,
       count(*) AS line_count, count(DISTINCT impression_id) FILTER (NOT malformed) AS distinct_ids
FROM records GROUP BY ALL
