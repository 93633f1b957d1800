SELECT p.pool_id, p.text, coalesce(c.records, 0) AS records
FROM text_pool p LEFT JOIN (SELECT text, count(*) AS records FROM rec GROUP BY text) c USING (text)
