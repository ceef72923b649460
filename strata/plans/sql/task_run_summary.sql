-- One row per task run from its distinct slices.
SELECT run_id, min(job_id) AS job_id, min(job_run_id) AS job_run_id, min(task_key) AS task_key,
       min(period_start_time) AS start_time, max(period_end_time) AS end_time,
       CAST(sum(execution_duration_seconds) AS BIGINT) AS execution_seconds,
       (arg_max(result_state, (period_start_time, result_state)) FILTER (WHERE result_state IS NOT NULL)) AS result_state
FROM (SELECT DISTINCT * FROM task_runs) GROUP BY run_id
