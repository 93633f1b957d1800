SELECT r.file_id, r.line_no, f.path, f.role, r.number, r.text
FROM rec r LEFT JOIN files f USING (file_id)
