-- Latest delivered version of every customer; null ids form one group.
SELECT customer_id, name, email, segment, _source_file, _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST,
             name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST) AS rn
  FROM landed_customers
) WHERE rn = 1
