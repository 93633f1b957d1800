SELECT * FROM (
    SELECT row_number() OVER (ORDER BY text, number) AS pos, number, text
    FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
) WHERE pos <= 1000
