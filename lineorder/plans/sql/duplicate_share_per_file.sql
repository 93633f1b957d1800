SELECT file_id, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS BIGINT) AS repeated,
       sum(CASE WHEN n >= 2 THEN n ELSE 0 END) / sum(n) AS share
FROM (SELECT file_id, text, count(*) AS n
      FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
      GROUP BY file_id, text)
GROUP BY file_id
