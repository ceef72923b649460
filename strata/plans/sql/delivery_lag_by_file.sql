-- Per delivered file: batch date, kind by name, rows, first arrival and days after the batch date.
WITH f AS (
  SELECT 'customers' AS entity, _source_file, count(*) AS rows, min(_ingested_at) AS first_taken_at FROM landed_customers GROUP BY 2
  UNION ALL
  SELECT 'orders', _source_file, count(*), min(_ingested_at) FROM landed_orders GROUP BY 2)
SELECT entity, _source_file,
       strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS batch_date,
       CASE WHEN regexp_matches(_source_file, '_late\.[^.]*$') THEN 'late'
            WHEN regexp_matches(_source_file, '_r\d+\.[^.]*$') THEN 'resent' ELSE 'regular' END AS kind,
       rows, first_taken_at,
       CAST(CAST(timezone('UTC', first_taken_at) AS DATE) - strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS INTEGER) AS lag_days
FROM f
