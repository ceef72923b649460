-- Raw status values per delivery day with their share of the day's rows.
SELECT batch_date, status, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY batch_date) AS share FROM (
  SELECT strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS batch_date, status, count(*) AS rows FROM landed_orders GROUP BY ALL)
