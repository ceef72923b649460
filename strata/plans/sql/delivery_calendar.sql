-- Files, rows and late files per entity and delivery day, with days that had no file.
WITH files AS (
  SELECT 'customers' AS entity, _source_file, strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE AS batch_date, count(*) AS rows, min(_ingested_at) AS taken
  FROM landed_customers GROUP BY _source_file
  UNION ALL
  SELECT 'orders', _source_file, strptime(regexp_extract(_source_file, '_(\d{8})[^/]*$', 1), '%Y%m%d')::DATE, count(*), min(_ingested_at) FROM landed_orders GROUP BY _source_file),
per_day AS (
  SELECT entity, batch_date, count(*) AS files, sum(rows) AS rows,
         count(*) FILTER (WHERE taken > (SELECT min(f2.taken) FROM files f2 WHERE f2.entity = f.entity AND f2.batch_date = f.batch_date)) AS late_files
  FROM files f GROUP BY entity, batch_date),
cal AS (
  SELECT e.entity, CAST(d.d AS DATE) AS batch_date
  FROM (VALUES ('customers'), ('orders')) e(entity),
       generate_series(DATE '2026-10-01', DATE '2026-12-31', INTERVAL 1 DAY) d(d))
SELECT cal.entity, cal.batch_date, coalesce(files, 0) AS files, CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       coalesce(late_files, 0) AS late_files, files IS NULL AS missing
FROM cal LEFT JOIN per_day p ON cal.entity = p.entity AND cal.batch_date = p.batch_date
