-- Nulls, blanks, distinct values and text lengths per raw column.
SELECT 'landed_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE trim(customer_id, ' ') = '') AS blanks, count(DISTINCT customer_id) AS distinct_values, min(length(customer_id)) AS min_length, max(length(customer_id)) AS max_length FROM landed_customers
UNION ALL
SELECT 'landed_customers' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE trim(name, ' ') = '') AS blanks, count(DISTINCT name) AS distinct_values, min(length(name)) AS min_length, max(length(name)) AS max_length FROM landed_customers
UNION ALL
SELECT 'landed_customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS nulls, count(*) FILTER (WHERE trim(email, ' ') = '') AS blanks, count(DISTINCT email) AS distinct_values, min(length(email)) AS min_length, max(length(email)) AS max_length FROM landed_customers
UNION ALL
SELECT 'landed_customers' AS table_name, 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS nulls, count(*) FILTER (WHERE trim(segment, ' ') = '') AS blanks, count(DISTINCT segment) AS distinct_values, min(length(segment)) AS min_length, max(length(segment)) AS max_length FROM landed_customers
UNION ALL
SELECT 'landed_customers' AS table_name, '_source_file' AS column_name, count(*) FILTER (WHERE _source_file IS NULL) AS nulls, count(*) FILTER (WHERE trim(_source_file, ' ') = '') AS blanks, count(DISTINCT _source_file) AS distinct_values, min(length(_source_file)) AS min_length, max(length(_source_file)) AS max_length FROM landed_customers
UNION ALL
SELECT 'landed_customers' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT _ingested_at) AS distinct_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM landed_customers
UNION ALL
SELECT 'landed_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE trim(order_id, ' ') = '') AS blanks, count(DISTINCT order_id) AS distinct_values, min(length(order_id)) AS min_length, max(length(order_id)) AS max_length FROM landed_orders
UNION ALL
SELECT 'landed_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE trim(customer_id, ' ') = '') AS blanks, count(DISTINCT customer_id) AS distinct_values, min(length(customer_id)) AS min_length, max(length(customer_id)) AS max_length FROM landed_orders
UNION ALL
SELECT 'landed_orders' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT amount) AS distinct_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM landed_orders
UNION ALL
SELECT 'landed_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS nulls, count(*) FILTER (WHERE trim(status, ' ') = '') AS blanks, count(DISTINCT status) AS distinct_values, min(length(status)) AS min_length, max(length(status)) AS max_length FROM landed_orders
UNION ALL
SELECT 'landed_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT order_date) AS distinct_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM landed_orders
UNION ALL
SELECT 'landed_orders' AS table_name, '_source_file' AS column_name, count(*) FILTER (WHERE _source_file IS NULL) AS nulls, count(*) FILTER (WHERE trim(_source_file, ' ') = '') AS blanks, count(DISTINCT _source_file) AS distinct_values, min(length(_source_file)) AS min_length, max(length(_source_file)) AS max_length FROM landed_orders
UNION ALL
SELECT 'landed_orders' AS table_name, '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks, count(DISTINCT _ingested_at) AS distinct_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM landed_orders
