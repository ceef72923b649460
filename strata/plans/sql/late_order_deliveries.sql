-- Per delivery day: late, future-dated and undated order rows, and the largest lag in days.
SELECT batch_date, count(*) AS rows,
       count(*) FILTER (WHERE batch_date - order_date > 30) AS late_rows,
       count(*) FILTER (WHERE order_date > batch_date) AS future_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_rows,
       CAST(max(batch_date - order_date) AS INTEGER) AS max_lag_days
FROM (SELECT strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS batch_date, order_date FROM landed_orders) GROUP BY batch_date
