-- Completed refined orders the customer summary cannot see, with the reason.
WITH latest_c AS (
  SELECT customer_id, name, email, segment, _source_file, _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC NULLS LAST,
      _source_file DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST) AS rn
    FROM landed_customers) WHERE rn = 1),
shaped_c AS (
  SELECT customer_id, name, email, array_to_string(list_transform(string_split(trim(segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment, _source_file, _ingested_at FROM latest_c),
refined_c AS (SELECT * FROM shaped_c WHERE email IS NOT NULL AND email <> ''),
latest_o AS (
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
SELECT order_id, customer_id, amount, order_date,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN customer_id IN (SELECT customer_id FROM landed_customers WHERE customer_id IS NOT NULL) THEN 'dropped_customer'
            ELSE 'unknown_customer' END AS reason
FROM refined_o o WHERE status = 'completed'
  AND NOT EXISTS (SELECT 1 FROM refined_c c WHERE c.customer_id = o.customer_id)
