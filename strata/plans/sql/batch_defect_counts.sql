-- Per delivered file: rows and rows with the planted defect of its entity.
SELECT _source_file, 'customers' AS entity, count(*) AS rows, 'missing_email' AS defect,
       count(*) FILTER (WHERE email IS NULL OR email = '') AS defect_rows,
       (count(*) FILTER (WHERE email IS NULL OR email = ''))::DOUBLE / count(*) AS defect_rate
FROM landed_customers GROUP BY _source_file
UNION ALL
SELECT _source_file, 'orders', count(*), 'negative_amount', count(*) FILTER (WHERE amount < 0),
       (count(*) FILTER (WHERE amount < 0))::DOUBLE / count(*)
FROM landed_orders GROUP BY _source_file
