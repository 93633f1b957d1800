SELECT file_id, line_no, number,
       CAST(length(CAST(abs(CAST(number AS HUGEINT)) AS VARCHAR)) AS INTEGER) AS digits,
       CAST(length(CAST(number AS VARCHAR)) + strlen(text) + 4 AS BIGINT) AS byte_length
FROM rec
