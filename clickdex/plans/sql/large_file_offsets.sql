SELECT file_path, line_no, byte_offset, line_text FROM shipped_lines
