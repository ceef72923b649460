-- Daily finished job run rows by state, once per distinct matching job name, trailing 30 days.
SELECT CAST(timezone('UTC', period_start_time) AS DATE) AS run_date, r.result_state, count(*) AS run_count
FROM job_runs r JOIN (SELECT DISTINCT job_id, name FROM job_names WHERE name LIKE '%Sales%') j ON r.job_id = j.job_id
WHERE r.period_start_time >= TIMESTAMPTZ '2026-12-31 12:00:00+00' - INTERVAL 30 DAY AND r.result_state IS NOT NULL
GROUP BY ALL ORDER BY run_date
