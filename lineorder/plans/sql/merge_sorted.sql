SELECT f.batch_id, row_number() OVER (PARTITION BY f.batch_id ORDER BY r.text, r.number) AS pos, r.number, r.text
FROM rec r JOIN files f USING (file_id)
WHERE f.role = 'sorted' AND f.batch_id IS NOT NULL
