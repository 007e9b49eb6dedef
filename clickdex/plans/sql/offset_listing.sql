SELECT byte_offset, line_text FROM file_lines
