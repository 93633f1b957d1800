SELECT request_id, status,
       CAST(CASE WHEN status = 'missing_argument' THEN -2 WHEN status = 'ok' THEN 0 ELSE -1 END AS INTEGER) AS exit_code,
       CASE WHEN status = 'ok' THEN n_records END AS records
FROM req
