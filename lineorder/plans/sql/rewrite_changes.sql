SELECT file_id, line_no,
       CASE WHEN regexp_matches(raw_text, '[\x{80}-\x{FF}]') THEN 'non_ascii' ELSE 'number_form' END AS change,
       unhex(substr(h, 2 * skip + 1, 2 * length(body))) AS raw,
       CAST(number AS VARCHAR) || '. ' || text AS line
FROM rec
WHERE body <> CAST(number AS VARCHAR) || '. ' || text
