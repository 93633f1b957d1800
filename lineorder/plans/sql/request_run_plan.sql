SELECT o.request_id, o.input_file_id, CAST(o.blk AS BIGINT) AS block_bytes,
       CAST(coalesce(k.records, 0) AS BIGINT) AS records,
       CAST(coalesce(k.runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(k.largest, 0) AS BIGINT) AS largest_run_records,
       CAST(CASE WHEN coalesce(k.runs, 0) <= 1 THEN 0 ELSE ceil(log(k.runs) / log(8) - 1e-9) END AS INTEGER) AS passes
FROM okreq o
LEFT JOIN (
    SELECT request_id, count(*) AS runs, sum(n) AS records, max(n) AS largest
    FROM (
        SELECT o.request_id, CASE WHEN o.blk IS NULL THEN 1 ELSE off.start_offset // o.blk + 1 END AS run,
               count(*) AS n
        FROM okreq o
        JOIN rec r ON r.file_id = o.input_file_id
        JOIN (SELECT file_id, line_no,
                     coalesce(sum(segment_bytes) OVER (PARTITION BY file_id ORDER BY line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_offset
              FROM seg) off ON off.file_id = r.file_id AND off.line_no = r.line_no
        GROUP BY 1, 2
    ) per_run
    GROUP BY request_id
) k ON k.request_id = o.request_id
