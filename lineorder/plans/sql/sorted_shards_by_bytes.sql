SELECT CAST(start_offset // 67108864 + 1 AS BIGINT) AS shard, count(*) AS rows,
       CAST(sum(byte_length) AS BIGINT) AS bytes, min(pos) AS first_pos, max(pos) AS last_pos,
       arg_min(text, pos) AS first_text, arg_max(text, pos) AS last_text
FROM (
    SELECT pos, text, byte_length,
           coalesce(sum(byte_length) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS start_offset
    FROM (
        SELECT row_number() OVER (ORDER BY text, number) AS pos, text,
               length(CAST(number AS VARCHAR)) + strlen(text) + 4 AS byte_length
        FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
    )
)
GROUP BY 1
