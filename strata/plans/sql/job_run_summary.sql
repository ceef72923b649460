-- One row per job run from its hourly slices.
SELECT run_id, min(job_id) AS job_id, min(period_start_time) AS start_time, max(period_end_time) AS end_time,
       CAST(floor((epoch_us(max(period_end_time)) - epoch_us(min(period_start_time))) / 1000000) AS BIGINT) AS duration_seconds,
       count(DISTINCT period_start_time) AS slices,
       (arg_max(result_state, (period_start_time, result_state)) FILTER (WHERE result_state IS NOT NULL)) AS result_state
FROM job_runs GROUP BY run_id
