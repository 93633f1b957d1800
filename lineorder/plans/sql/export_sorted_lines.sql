SELECT pos, line, byte_length,
       CAST(coalesce(sum(byte_length) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
           AS start_offset
FROM (
    SELECT row_number() OVER (ORDER BY text, number) AS pos, CAST(number AS VARCHAR) || '. ' || text AS line,
           CAST(strlen(CAST(number AS VARCHAR) || '. ' || text) + 2 AS BIGINT) AS byte_length
    FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
)
