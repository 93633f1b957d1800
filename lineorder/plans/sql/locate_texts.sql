-- Lines of the unsorted files with, and before, each pool text.
SELECT p.pool_id, p.text, count(*) FILTER (r.text = p.text) AS records, 1 + count(*) FILTER (r.text < p.text) AS first_pos,
       CAST(coalesce(sum(r.size) FILTER (r.text < p.text), 0) AS BIGINT) AS start_offset, CAST(coalesce(sum(r.size) FILTER (r.text = p.text), 0) AS BIGINT) AS bytes
FROM text_pool p LEFT JOIN (
    SELECT text, length(CAST(number AS VARCHAR)) + strlen(text) + 4 AS size
    FROM rec WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')) r ON r.text <= p.text
GROUP BY p.pool_id, p.text
