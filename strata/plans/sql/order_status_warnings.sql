-- Refined orders whose status is not exactly one of the three expected values.
WITH latest_o AS (
  SELECT order_id, customer_id, amount, status, order_date, _source_file, _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC NULLS LAST,
      _source_file DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
      status DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM landed_orders) WHERE rn = 1),
shaped_o AS (
  SELECT order_id, customer_id, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, status, order_date,
         _source_file, _ingested_at, amount AS raw_amount FROM latest_o),
refined_o AS (
  SELECT order_id, customer_id, amount, status, order_date, _source_file, _ingested_at FROM shaped_o WHERE amount > 0)
SELECT * FROM refined_o WHERE NOT coalesce(status IN ('completed', 'pending', 'cancelled'), false)
