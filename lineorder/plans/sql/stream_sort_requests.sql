SELECT request_id, status,
       CASE status WHEN 'missing_argument' THEN -2 WHEN 'ok' THEN 0 ELSE -1 END AS exit_code,
       CASE WHEN status = 'ok' THEN records END AS records,
       CASE WHEN status = 'ok' THEN bytes END AS bytes
FROM (
    SELECT r.request_id,
           CASE WHEN any_value(input_path) IS NULL OR any_value(output_path) IS NULL THEN 'missing_argument'
                WHEN any_value(regexp_full_match(input_path, '\s*') OR regexp_full_match(output_path, '\s*')) THEN 'empty_path'
                WHEN any_value(r.file_id) IS NULL THEN 'no_input'
                WHEN coalesce(bool_or(s.outcome NOT IN ('record', 'incomplete_tail')), false) THEN 'bad_line'
                ELSE 'ok' END AS status,
           count(*) FILTER (s.outcome = 'record') AS records,
           CAST(coalesce(sum(length(CAST(s.value AS VARCHAR)) + length(s.raw_text) + 4) FILTER (s.outcome = 'record'), 0) AS BIGINT) AS bytes
    FROM (
        SELECT q.*, (SELECT f.file_id FROM line_files f WHERE f.path = q.input_path AND f.landed_at <= q.submitted_at
                     ORDER BY f.landed_at DESC, f.file_id DESC LIMIT 1) AS file_id
        FROM (SELECT DISTINCT ON (request_id) * FROM sort_requests) q
    ) r
    LEFT JOIN (
        SELECT seg.*, first_landed FROM seg
        JOIN (SELECT file_id, line_no, min(landed_at) AS first_landed FROM raw_lines GROUP BY ALL) USING (file_id, line_no)
    ) s ON s.file_id = r.file_id AND s.first_landed <= r.submitted_at
    GROUP BY r.request_id
)
