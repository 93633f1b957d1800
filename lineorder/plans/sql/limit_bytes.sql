SELECT file_id, line_no, start_offset, byte_length FROM (
    SELECT file_id, line_no, byte_length,
           CAST(coalesce(sum(byte_length) OVER (PARTITION BY file_id ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start_offset
    FROM (SELECT file_id, line_no, CAST(length(CAST(number AS VARCHAR)) + strlen(text) + 4 AS BIGINT) AS byte_length
          FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted'))
) WHERE start_offset < 65536
