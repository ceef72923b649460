-- Daily finished job run rows by state for jobs with any matching name, each row once.
SELECT CAST(timezone('UTC', period_start_time) AS DATE) AS run_date, result_state, count(*) AS run_count
FROM job_runs WHERE job_id IN (SELECT job_id FROM job_names WHERE name LIKE '%Sales%')
  AND period_start_time >= TIMESTAMPTZ '2026-12-31 12:00:00+00' - INTERVAL 30 DAY AND result_state IS NOT NULL
GROUP BY ALL ORDER BY run_date
