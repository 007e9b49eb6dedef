SELECT source_log, log_file, line_no,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN is_object THEN 'no_id' ELSE 'not_json' END AS outcome,
       is_impression, raw_line
FROM records WHERE malformed
