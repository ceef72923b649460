-- Per entity and delivery day, the share of raw rows that break the drop rule on their own.
SELECT 'customers' AS entity, strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS batch_date, count(*) AS rows,
       count(*) FILTER (WHERE email IS NULL OR email = '') AS failed,
       (count(*) FILTER (WHERE email IS NULL OR email = ''))::DOUBLE / count(*) AS rate
FROM landed_customers GROUP BY ALL
UNION ALL
SELECT 'orders', strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE, count(*),
       count(*) FILTER (WHERE NOT coalesce(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) > 0, false)),
       (count(*) FILTER (WHERE NOT coalesce(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) > 0, false)))::DOUBLE / count(*)
FROM landed_orders GROUP BY ALL
