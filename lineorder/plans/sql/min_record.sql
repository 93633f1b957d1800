SELECT number, text FROM rec
WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
ORDER BY text, number LIMIT 1
