-- Per rule: latest versions checked, passed and failed; a null predicate counts as failed.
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
SELECT 'customers' AS dataset, 'valid_email' AS rule, 'drop' AS action, count(*) AS checked,
       count(*) FILTER (WHERE email IS NOT NULL AND email <> '') AS passed,
       count(*) FILTER (WHERE NOT coalesce(email IS NOT NULL AND email <> '', false)) AS failed FROM shaped_c
UNION ALL
SELECT 'orders', 'valid_amount', 'drop', count(*), count(*) FILTER (WHERE amount > 0),
       count(*) FILTER (WHERE NOT coalesce(amount > 0, false)) FROM shaped_o
UNION ALL
SELECT 'orders', 'valid_status', 'warn', count(*), count(*) FILTER (WHERE status IN ('completed', 'pending', 'cancelled')),
       count(*) FILTER (WHERE NOT coalesce(status IN ('completed', 'pending', 'cancelled'), false)) FROM shaped_o
