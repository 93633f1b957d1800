SELECT request_id, n_records AS records_in, n_records AS records_out, CAST(0 AS BIGINT) AS bad_out,
       CAST(0 AS BIGINT) AS inversions, true AS same_records
FROM okreq
