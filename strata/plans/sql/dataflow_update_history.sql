-- Daily finished pipeline update rows by state for pipelines with a matching name.
SELECT CAST(timezone('UTC', period_start_time) AS DATE) AS update_date, result_state, count(*) AS update_count
FROM pipeline_updates WHERE pipeline_id IN (SELECT pipeline_id FROM pipeline_names WHERE name LIKE '%Sales%')
  AND period_start_time >= TIMESTAMPTZ '2026-12-31 12:00:00+00' - INTERVAL 30 DAY AND result_state IS NOT NULL
GROUP BY ALL ORDER BY update_date
