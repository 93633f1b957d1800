SELECT f.file_id, f.path,
       coalesce(a.segments, 0) AS segments, coalesce(a.crlf_segments, 0) AS crlf_segments,
       coalesce(a.bare_lf, 0) AS bare_lf, coalesce(a.bare_cr, 0) AS bare_cr,
       coalesce(a.has_bom, false) AS has_bom, coalesce(a.tail, false) AS tail,
       (coalesce(a.bare_lf, 0) > 0 AND coalesce(a.crlf_segments, 0) = 0) AS lf_only,
       coalesce(a.records, 0) AS records, coalesce(a.bytes, 0) AS bytes
FROM files f LEFT JOIN (
    SELECT file_id, count(*) AS segments, count(*) FILTER (WHERE has_crlf) AS crlf_segments,
           CAST(sum(length(s) - length(replace(s, chr(10), '')) - (length(s) - length(replace(s, chr(13) || chr(10), ''))) // 2) AS BIGINT) AS bare_lf,
           CAST(sum(length(s) - length(replace(s, chr(13), '')) - (length(s) - length(replace(s, chr(13) || chr(10), ''))) // 2) AS BIGINT) AS bare_cr,
           bool_or(has_bom) AS has_bom, NOT arg_max(has_crlf, line_no) AS tail,
           count(*) FILTER (WHERE outcome = 'record') AS records, CAST(sum(segment_bytes) AS BIGINT) AS bytes
    FROM seg GROUP BY file_id
) a USING (file_id)
