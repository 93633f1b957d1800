SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS seq, line_no, number, text
FROM rec
WHERE file_id NOT IN (
    SELECT file_id FROM seg WHERE outcome IN ('bad_eol', 'no_separator', 'number_too_long', 'bad_number'))
