-- Sort requests resolved to their input file, after segments.sql:
-- req (distinct requests with status, exit_code, input_file_id, records).
req0 AS (
    SELECT DISTINCT ON (request_id) * FROM sort_requests
),
inputs AS (
    SELECT path, arg_max(file_id, (landed_at, file_id)) AS input_file_id FROM files GROUP BY path
),
badf AS (
    SELECT DISTINCT file_id FROM seg WHERE outcome IN ('bad_eol', 'no_separator', 'number_too_long', 'bad_number')
),
cnt AS (
    SELECT file_id, count(*) AS n FROM rec GROUP BY file_id
),
req AS (
    SELECT r.*, i.input_file_id,
           CASE WHEN r.input_path IS NULL OR r.output_path IS NULL THEN 'missing_argument'
                WHEN regexp_full_match(r.input_path, '\s*') OR regexp_full_match(r.output_path, '\s*') THEN 'empty_path'
                WHEN i.input_file_id IS NULL THEN 'no_input'
                WHEN i.input_file_id IN (SELECT file_id FROM badf) THEN 'bad_line'
                ELSE 'ok' END AS status,
           coalesce((SELECT n FROM cnt WHERE cnt.file_id = i.input_file_id), 0) AS n_records
    FROM req0 r LEFT JOIN inputs i ON r.input_path = i.path
),
okreq AS (
    SELECT *, CASE WHEN block_size > 0 AND (memory_limit IS NULL OR memory_limit <= 0 OR memory_limit >= block_size)
                       THEN block_size
                   WHEN memory_limit > 0 THEN memory_limit END AS blk
    FROM req WHERE status = 'ok'
)
