-- Delivery days whose order quarantine rate exceeds mean + 3 deviations of up to 14 earlier days.
WITH b AS (SELECT batch_date, rate FROM (SELECT 'customers' AS entity, strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS batch_date, count(*) AS rows,
       count(*) FILTER (WHERE email IS NULL OR email = '') AS failed,
       (count(*) FILTER (WHERE email IS NULL OR email = ''))::DOUBLE / count(*) AS rate
FROM landed_customers GROUP BY ALL
UNION ALL
SELECT 'orders', strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE, count(*),
       count(*) FILTER (WHERE NOT coalesce(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) > 0, false)),
       (count(*) FILTER (WHERE NOT coalesce(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) > 0, false)))::DOUBLE / count(*)
FROM landed_orders GROUP BY ALL) WHERE entity = 'orders'),
s AS (
  SELECT batch_date, rate,
         count(rate) OVER w AS n, avg(rate) OVER w AS mean, stddev_pop(rate) OVER w AS stddev
  FROM b WINDOW w AS (ORDER BY batch_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT batch_date, rate, mean, stddev, mean + 3 * stddev AS threshold, rate > mean + 3 * stddev AS anomaly
FROM s WHERE n >= 7
