SELECT file_id, arg_min(number, (text, number)) AS number, arg_min(text, (text, number)) AS text
FROM rec GROUP BY file_id
