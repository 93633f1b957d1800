SELECT file_id, line_no, number, text, prev_line_no, prev_number, prev_text FROM (
    SELECT file_id, line_no, number, text,
           lag(line_no) OVER w AS prev_line_no, lag(number) OVER w AS prev_number, lag(text) OVER w AS prev_text
    FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'sorted')
    WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
) WHERE prev_text > text OR (prev_text = text AND prev_number > number)
