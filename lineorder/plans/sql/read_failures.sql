SELECT b.file_id, f.path, b.first_bad_line_no, b.first_bad_outcome
FROM (SELECT file_id, min(line_no) AS first_bad_line_no, arg_min(outcome, line_no) AS first_bad_outcome
      FROM seg WHERE outcome IN ('bad_eol', 'no_separator', 'number_too_long', 'bad_number')
      GROUP BY file_id) b
LEFT JOIN files f USING (file_id)
