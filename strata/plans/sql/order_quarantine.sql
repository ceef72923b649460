-- Latest versions removed by a drop rule, with the raw value that broke it.
WITH latest_c AS (
  SELECT customer_id, name, email, segment, _source_file, _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC NULLS LAST,
      _source_file DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST) AS rn
    FROM landed_customers) WHERE rn = 1),
shaped_c AS (
  SELECT customer_id, name, email, array_to_string(list_transform(string_split(trim(segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment, _source_file, _ingested_at FROM latest_c),
latest_o AS (
  SELECT order_id, customer_id, amount, status, order_date, _source_file, _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC NULLS LAST,
      _source_file DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
      status DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM landed_orders) WHERE rn = 1),
shaped_o AS (
  SELECT order_id, customer_id, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount, status, order_date,
         _source_file, _ingested_at, amount AS raw_amount FROM latest_o)
SELECT 'customers' AS entity, customer_id AS record_key, 'valid_email' AS rule, email AS raw_value, _source_file, _ingested_at
FROM shaped_c WHERE NOT coalesce(email IS NOT NULL AND email <> '', false)
UNION ALL
SELECT 'orders', order_id, 'valid_amount',
       CASE WHEN raw_amount IS NULL THEN NULL
            ELSE rtrim(rtrim(CAST(CAST(raw_amount AS VARCHAR) AS DECIMAL(38,10))::VARCHAR, '0'), '.') END,
       _source_file, _ingested_at
FROM shaped_o WHERE NOT coalesce(amount > 0, false)
