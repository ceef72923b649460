-- The five smallest rows of each delivered file under its order columns, nulls first.
SELECT * FROM (
  SELECT _source_file,
         CAST(row_number() OVER (PARTITION BY _source_file ORDER BY order_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
              amount ASC NULLS FIRST, status ASC NULLS FIRST, order_date ASC NULLS FIRST) AS INTEGER) AS rank,
         order_id, customer_id, amount, status, order_date
  FROM landed_orders)
WHERE rank <= 5
