SELECT file_id, line_no,
       unhex(substr(h, 2 * (skip + sep_at + 1) + 1, 2 * length(raw_text))) AS raw_text,
       text AS folded_text,
       CAST(length(raw_text) - length(regexp_replace(raw_text, '[\x{80}-\x{FF}]', '', 'g')) AS INTEGER) AS replaced
FROM rec
WHERE regexp_matches(raw_text, '[\x{80}-\x{FF}]')
