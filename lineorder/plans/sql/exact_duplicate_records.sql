SELECT number, text, count(*) AS copies, count(DISTINCT file_id) AS files
FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
GROUP BY number, text HAVING count(*) >= 2
