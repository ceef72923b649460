-- Validity intervals of each customer's distinct consecutive values.
WITH s AS (
  SELECT *, lag(struct_pack(name := name, email := email, segment := segment)) OVER w AS prev,
         row_number() OVER w AS i
  FROM landed_customers WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at ASC NULLS FIRST, _source_file ASC NULLS FIRST,
               name ASC NULLS FIRST, email ASC NULLS FIRST, segment ASC NULLS FIRST)),
v AS (SELECT * FROM s WHERE i = 1 OR struct_pack(name := name, email := email, segment := segment) IS DISTINCT FROM prev)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, email, segment,
       _ingested_at AS valid_from, lead(_ingested_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at ASC NULLS FIRST, _source_file ASC NULLS FIRST,
             name ASC NULLS FIRST, email ASC NULLS FIRST, segment ASC NULLS FIRST)
