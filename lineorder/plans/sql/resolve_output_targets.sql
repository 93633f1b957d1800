SELECT output_path, arg_max(request_id, (submitted_at, request_id)) AS request_id, count(*) AS requests,
       arg_max(n_records, (submitted_at, request_id)) AS records
FROM okreq GROUP BY output_path
