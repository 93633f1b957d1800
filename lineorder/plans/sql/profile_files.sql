SELECT r.file_id, f.role, count(*) AS records, count(DISTINCT r.text) AS distinct_texts,
       count(*) FILTER (WHERE strlen(r.text) = 0) AS empty_texts,
       CAST(min(strlen(r.text)) AS INTEGER) AS min_text_len, CAST(max(strlen(r.text)) AS INTEGER) AS max_text_len,
       min(r.number) AS min_number, max(r.number) AS max_number,
       count(*) FILTER (WHERE r.number = 0) AS zero_numbers
FROM rec r LEFT JOIN files f USING (file_id)
GROUP BY r.file_id, f.role
