SELECT log_file, line_no, left(raw_line, greatest(instr(raw_line, '{') - 1, 0)) AS prefix_text,
       is_impression, malformed, impression_id, referrer, ad_id, ts, user_id, device, slot, ip
FROM records
