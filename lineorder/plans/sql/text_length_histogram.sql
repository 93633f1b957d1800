SELECT CAST(bucket AS INTEGER) AS bucket,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE 2 ** (bucket - 1) END AS BIGINT) AS min_len,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE 2 ** bucket - 1 END AS BIGINT) AS max_len,
       count(*) AS records, CAST(sum(L) AS BIGINT) AS bytes
FROM (SELECT strlen(text) AS L,
             CASE WHEN strlen(text) = 0 THEN 0 ELSE floor(log2(strlen(text)) + 1e-9)::INTEGER + 1 END AS bucket
      FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted'))
GROUP BY bucket
