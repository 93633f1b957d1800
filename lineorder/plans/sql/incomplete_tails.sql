SELECT t.file_id, t.line_no, CAST(t.segment_bytes AS BIGINT) AS byte_length,
       coalesce(e.hit, false) AS same_as_earlier
FROM seg t
JOIN (SELECT file_id, max(line_no) AS line_no FROM seg GROUP BY file_id) m USING (file_id, line_no)
LEFT JOIN (
    SELECT DISTINCT t2.file_id, true AS hit
    FROM seg t2 JOIN seg e2 ON e2.file_id = t2.file_id AND e2.line_no < t2.line_no
                             AND e2.data = t2.data || '\x0D\x0A'::BLOB
    WHERE NOT t2.has_crlf
) e USING (file_id)
WHERE NOT t.has_crlf
