SELECT term, file_path, list(token_pos ORDER BY token_pos) AS positions FROM tokens GROUP BY term, file_path
