SELECT file_id, line_no, outcome,
       CASE WHEN outcome = 'record' THEN value END AS number,
       CASE WHEN outcome = 'record' THEN regexp_replace(raw_text, '[\x{80}-\x{FF}]', '?', 'g') END AS text
FROM seg
