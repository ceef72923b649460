-- Status changes between neighbouring delivered versions of the same order.
WITH s AS (
  SELECT order_id, status, lag(status) OVER w AS from_status, row_number() OVER w AS i
  FROM landed_orders WHERE order_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY _ingested_at ASC NULLS FIRST, _source_file ASC NULLS FIRST,
               customer_id ASC NULLS FIRST, amount ASC NULLS FIRST, status ASC NULLS FIRST, order_date ASC NULLS FIRST))
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE i > 1 AND from_status IS DISTINCT FROM status GROUP BY ALL
