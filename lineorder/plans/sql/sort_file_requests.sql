SELECT o.request_id, row_number() OVER (PARTITION BY o.request_id ORDER BY r.text, r.number) AS pos, r.number, r.text
FROM okreq o JOIN rec r ON r.file_id = o.input_file_id
