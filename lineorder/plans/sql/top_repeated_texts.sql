SELECT CAST(rank AS INTEGER) AS rank, text, records, share FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, text) AS rank, text, count(*) AS records,
           count(*) / sum(count(*)) OVER () AS share
    FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
    GROUP BY text
) WHERE rank <= 100
