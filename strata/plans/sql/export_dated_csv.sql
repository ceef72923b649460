-- Dated files per batch date, one for every million rows, holding exactly that date's order rows, however often the date is written.
SELECT strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS batch_date,
       CAST(ceil(count(*) / 1000000) AS BIGINT) AS files, count(*) AS rows
FROM landed_orders GROUP BY 1
