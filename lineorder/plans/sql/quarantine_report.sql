SELECT s.file_id, f.path, s.outcome, count(*) AS segments, CAST(sum(s.segment_bytes) AS BIGINT) AS bytes,
       min(s.line_no) AS first_line_no
FROM seg s LEFT JOIN files f USING (file_id)
GROUP BY s.file_id, f.path, s.outcome
