SELECT file_id, line_no, number, dense_rank() OVER (ORDER BY text) AS text_code
FROM rec
