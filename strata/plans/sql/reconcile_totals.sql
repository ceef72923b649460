-- The summary's grand total against completed refined orders of refined customers.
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
  SELECT order_id, customer_id, amount, status, order_date, _source_file, _ingested_at FROM shaped_o WHERE amount > 0),
gold AS (
  SELECT c.customer_id, c.name, c.email, c.segment, CAST(sum(o.amount) AS DECIMAL(20,2)) AS total_amount,
         count(o.order_id) AS order_count, max(o.order_date) AS last_order_date
  FROM refined_c c JOIN refined_o o ON c.customer_id = o.customer_id
  WHERE o.status = 'completed' GROUP BY c.customer_id, c.name, c.email, c.segment),
t AS (SELECT (SELECT coalesce(sum(total_amount), 0) FROM gold) AS gold_total,
             (SELECT coalesce(sum(amount), 0) FROM refined_o WHERE status = 'completed'
                AND customer_id IN (SELECT customer_id FROM refined_c)) AS silver_total)
SELECT CAST(gold_total AS DECIMAL(30,2)) AS gold_total, CAST(silver_total AS DECIMAL(20,2)) AS silver_total,
       CAST(abs(gold_total - silver_total) AS DECIMAL(31,2)) AS difference, abs(gold_total - silver_total) < 0.01 AS passed
FROM t
