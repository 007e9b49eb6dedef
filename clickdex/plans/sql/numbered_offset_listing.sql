SELECT row_number() OVER (ORDER BY byte_offset, line_text) AS listing_no, byte_offset, line_text FROM shipped_lines
