SELECT file_path, lag(line_no, 1, 0) OVER (PARTITION BY file_path ORDER BY line_no) + 1 AS first_line_no,
       line_no - 1 AS last_line_no
FROM shipped_lines WHERE line_no >= 1
QUALIFY first_line_no <= last_line_no
