SELECT request_id, row_estimate,
       CAST(floor(least(row_estimate * effective_dup_ratio, 10000)) AS INTEGER) AS pool_size
FROM (
    SELECT request_id, effective_dup_ratio,
           CAST(size_bytes // ((effective_max_len - 1) // 2 + 23) AS BIGINT) AS row_estimate
    FROM (SELECT DISTINCT ON (request_id) *, CAST(coalesce(max_len, 1024) AS INTEGER) AS effective_max_len,
                 CAST(coalesce(dup_ratio, 0.01) AS DOUBLE) AS effective_dup_ratio
          FROM gen_requests)
    WHERE output_path IS NOT NULL AND size_bytes IS NOT NULL AND size_bytes > 0
      AND effective_max_len BETWEEN 1 AND 2048 AND NOT isnan(effective_dup_ratio)
      AND effective_dup_ratio BETWEEN 0 AND 1 AND NOT regexp_full_match(output_path, '\s*')
)
