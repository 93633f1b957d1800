SELECT request_id,
       CASE WHEN output_path IS NULL OR size_bytes IS NULL THEN 'missing_argument'
            WHEN failures = '' THEN 'ok' ELSE failures END AS status,
       CAST(CASE WHEN output_path IS NULL OR size_bytes IS NULL THEN -2
                 WHEN failures = '' THEN 0 ELSE -1 END AS INTEGER) AS exit_code,
       effective_max_len, effective_dup_ratio
FROM (
    SELECT *, concat_ws(',',
               CASE WHEN NOT coalesce(size_bytes > 0, false) THEN 'size' END,
               CASE WHEN NOT (effective_max_len BETWEEN 1 AND 2048) THEN 'max_len' END,
               CASE WHEN isnan(effective_dup_ratio) OR NOT (effective_dup_ratio BETWEEN 0 AND 1) THEN 'dup_ratio' END,
               CASE WHEN regexp_full_match(output_path, '\s*') THEN 'output_path' END) AS failures
    FROM (SELECT DISTINCT ON (request_id) *, CAST(coalesce(max_len, 1024) AS INTEGER) AS effective_max_len,
                 CAST(coalesce(dup_ratio, 0.01) AS DOUBLE) AS effective_dup_ratio
          FROM gen_requests)
)
