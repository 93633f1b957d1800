SELECT count(*) AS records,
       CAST(coalesce(sum(length(CAST(number AS VARCHAR)) + strlen(text) + 4), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE text IN (SELECT text FROM text_pool)) AS pool_hits
FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
