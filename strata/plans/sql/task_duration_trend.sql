-- Task durations of orchestration jobs over the trailing 30 days, unaggregated.
SELECT CAST(timezone('UTC', period_start_time) AS DATE) AS run_date, task_key, execution_duration_seconds
FROM task_runs WHERE job_id IN (SELECT job_id FROM job_names WHERE name LIKE '%Sales%Orchestration%')
  AND period_start_time >= TIMESTAMPTZ '2026-12-31 12:00:00+00' - INTERVAL 30 DAY AND execution_duration_seconds IS NOT NULL
ORDER BY run_date
