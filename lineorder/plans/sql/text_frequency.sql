SELECT text, count(*) AS records, count(DISTINCT number) AS distinct_numbers,
       min(number) AS min_number, max(number) AS max_number
FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
GROUP BY text
