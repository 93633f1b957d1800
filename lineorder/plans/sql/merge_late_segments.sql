-- Records that landed after their request was submitted, with their place among all records of its input.
SELECT request_id, pos, number, text FROM (
    SELECT w.request_id, row_number() OVER (PARTITION BY w.request_id ORDER BY r.text, r.number, a.landed_at > w.submitted_at) AS pos,
           r.number, r.text, a.landed_at > w.submitted_at AS late
    FROM (SELECT * FROM okreq
          QUALIFY row_number() OVER (PARTITION BY output_path ORDER BY submitted_at DESC, request_id DESC) = 1) w
    JOIN rec r ON r.file_id = w.input_file_id
    JOIN (SELECT file_id, line_no, min(landed_at) AS landed_at FROM raw_lines GROUP BY ALL) a ON a.file_id = r.file_id AND a.line_no = r.line_no
) WHERE late
