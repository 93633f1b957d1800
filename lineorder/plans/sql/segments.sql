-- Distinct segments of raw_lines, parsed by the line rules, as DuckDB common
-- table expressions: seg (every segment with its outcome) and rec (records).
-- Each byte becomes one character (code point = byte value) through hex().
hx AS (
    SELECT DISTINCT ON (file_id, line_no) file_id, line_no, data, hex(data) AS h
    FROM raw_lines
),
ch AS (
    SELECT file_id, line_no, data, h, octet_length(data) AS segment_bytes,
           array_to_string(list_transform(regexp_extract_all(h, '..'),
               lambda x: chr(('0x' || x)::INTEGER)), '') AS s
    FROM hx
),
st AS (
    SELECT *,
           suffix(s, chr(13) || chr(10)) AS has_crlf,
           (line_no = 1 AND prefix(s, chr(239) || chr(187) || chr(191))) AS has_bom
    FROM ch
),
bd AS (
    SELECT *,
           CASE WHEN has_bom THEN 3 ELSE 0 END AS skip,
           CASE WHEN has_crlf THEN length(s) - 2 ELSE length(s) END AS body_end
    FROM st
),
sp AS (
    SELECT *, substr(s, skip + 1, body_end - skip) AS body FROM bd
),
fl AS (
    SELECT *, strpos(body, '. ') AS sep_at FROM sp
),
fd AS (
    SELECT *,
           CASE WHEN sep_at > 0 THEN substr(body, 1, sep_at - 1) END AS field,
           CASE WHEN sep_at > 0 THEN substr(body, sep_at + 2) END AS raw_text
    FROM fl
),
seg AS MATERIALIZED (
    SELECT file_id, line_no, data, h, s, segment_bytes, has_crlf, has_bom, skip, body, sep_at, raw_text,
           CASE
               WHEN NOT has_crlf THEN 'incomplete_tail'
               WHEN strpos(body, chr(13)) > 0 THEN 'bad_eol'
               WHEN sep_at = 0 THEN 'no_separator'
               WHEN length(field) > 19 THEN 'number_too_long'
               WHEN NOT regexp_full_match(field, '[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*\x00*')
                    OR TRY_CAST(regexp_extract(field, '^[\t\n\x0B\f\r ]*([+-]?[0-9]+)', 1) AS BIGINT) IS NULL
                   THEN 'bad_number'
               ELSE 'record'
           END AS outcome,
           TRY_CAST(regexp_extract(field, '^[\t\n\x0B\f\r ]*([+-]?[0-9]+)', 1) AS BIGINT) AS value
    FROM fd
),
rec AS MATERIALIZED (
    SELECT file_id, line_no, value AS number,
           regexp_replace(raw_text, '[\x{80}-\x{FF}]', '?', 'g') AS text,
           raw_text, body, h, skip, sep_at
    FROM seg WHERE outcome = 'record'
),
files AS (
    SELECT * FROM line_files
)
