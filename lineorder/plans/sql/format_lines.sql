SELECT file_id, line_no, CAST(number AS VARCHAR) || '. ' || text AS line,
       CAST(strlen(CAST(number AS VARCHAR) || '. ' || text) + 2 AS BIGINT) AS byte_length
FROM rec
