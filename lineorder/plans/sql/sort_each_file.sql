SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY text, number) AS pos, number, text
FROM rec
WHERE file_id IN (SELECT file_id FROM files WHERE role = 'unsorted')
  AND file_id NOT IN (
      SELECT file_id FROM seg WHERE outcome IN ('bad_eol', 'no_separator', 'number_too_long', 'bad_number'))
