-- Latest version per customer, segment trimmed of spaces and capitalised per word, missing emails dropped.
SELECT customer_id, name, email,
       array_to_string(list_transform(string_split(trim(segment, ' '), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment,
       _source_file, _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST,
             name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST) AS rn
  FROM landed_customers
) WHERE rn = 1 AND email IS NOT NULL AND email <> ''
