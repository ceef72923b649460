-- Null, repeated and copied keys per raw table.
SELECT 'landed_customers' AS table_name, 'customer_id' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys, count(DISTINCT customer_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM landed_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_customers)) AS exact_copy_rows
FROM landed_customers
UNION ALL
SELECT 'landed_orders' AS table_name, 'order_id' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT order_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT order_id FROM landed_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_orders)) AS exact_copy_rows
FROM landed_orders
UNION ALL
SELECT 'usage_records' AS table_name, 'record_id' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE record_id IS NULL) AS null_keys, count(DISTINCT record_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT record_id FROM usage_records WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usage_records)) AS exact_copy_rows
FROM usage_records
UNION ALL
SELECT 'job_runs' AS table_name, 'run_id' AS key_column, count(*) AS rows,
       count(*) FILTER (WHERE run_id IS NULL) AS null_keys, count(DISTINCT run_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT run_id FROM job_runs WHERE run_id IS NOT NULL GROUP BY run_id HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_runs)) AS exact_copy_rows
FROM job_runs
