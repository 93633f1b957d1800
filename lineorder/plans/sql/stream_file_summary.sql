SELECT s.file_id, count(*) AS segments, count(*) FILTER (WHERE s.outcome = 'record') AS records,
       count(*) FILTER (WHERE s.outcome IN ('bad_eol', 'no_separator', 'number_too_long', 'bad_number')) AS bad_lines,
       bool_or(s.outcome = 'incomplete_tail') AS tail, CAST(sum(s.segment_bytes) AS BIGINT) AS bytes,
       CAST((SELECT max(landed_at) FROM raw_lines x WHERE x.file_id = s.file_id) AS TIMESTAMP) AS last_landed_at
FROM seg s GROUP BY s.file_id
