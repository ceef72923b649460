-- Files that delivered the same whole row more than once.
SELECT 'customers' AS entity, _source_file, count(*) AS rows, count(DISTINCT (customer_id, name, email, segment, _ingested_at)) AS distinct_rows,
       count(*) - count(DISTINCT (customer_id, name, email, segment, _ingested_at)) AS extra_copies
FROM landed_customers GROUP BY _source_file
HAVING count(*) > count(DISTINCT (customer_id, name, email, segment, _ingested_at))
UNION ALL
SELECT 'orders', _source_file, count(*), count(DISTINCT (order_id, customer_id, amount, status, order_date, _ingested_at)),
       count(*) - count(DISTINCT (order_id, customer_id, amount, status, order_date, _ingested_at))
FROM landed_orders GROUP BY _source_file
HAVING count(*) > count(DISTINCT (order_id, customer_id, amount, status, order_date, _ingested_at))
