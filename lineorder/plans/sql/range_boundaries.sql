SELECT CAST(shard AS INTEGER) AS shard, count(*) AS rows,
       arg_min(number, pos) AS first_number, arg_min(text, pos) AS first_text,
       arg_max(number, pos) AS last_number, arg_max(text, pos) AS last_text
FROM (
    SELECT pos, number, text, (pos * 100 + n - 1) // n AS shard FROM (
        SELECT row_number() OVER (ORDER BY text, number) AS pos, count(*) OVER () AS n, number, text
        FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
    )
)
GROUP BY shard
