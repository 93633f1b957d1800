SELECT f.file_id, coalesce(c.records, 0) AS records, coalesce(c.ties, 0) AS ties,
       coalesce(c.inversions, 0) AS inversions, coalesce(c.inversions, 0) = 0 AS is_sorted
FROM files f LEFT JOIN (
    SELECT file_id, count(*) AS records,
           count(*) FILTER (WHERE pt = text AND pn = number) AS ties,
           count(*) FILTER (WHERE pt > text OR (pt = text AND pn > number)) AS inversions
    FROM (SELECT file_id, text, number,
                 lag(text) OVER (PARTITION BY file_id ORDER BY line_no) AS pt,
                 lag(number) OVER (PARTITION BY file_id ORDER BY line_no) AS pn
          FROM rec)
    GROUP BY file_id
) c USING (file_id)
WHERE f.role = 'sorted'
