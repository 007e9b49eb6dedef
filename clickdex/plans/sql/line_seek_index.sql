SELECT file_path, byte_offset // 4096 AS block_no, min(line_no) AS first_line_no, min(byte_offset) AS first_offset,
       count(*) AS line_count, sum(bytes)::BIGINT AS byte_count
FROM shipped_lines GROUP BY ALL
