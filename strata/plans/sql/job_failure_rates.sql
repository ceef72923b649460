-- Per job, the share of finished runs in the trailing 30 days that failed or timed out.
WITH runs AS (SELECT run_id, min(job_id) AS job_id, min(period_start_time) AS start_time, max(period_end_time) AS end_time,
       CAST(floor((epoch_us(max(period_end_time)) - epoch_us(min(period_start_time))) / 1000000) AS BIGINT) AS duration_seconds,
       count(DISTINCT period_start_time) AS slices,
       (arg_max(result_state, (period_start_time, result_state)) FILTER (WHERE result_state IS NOT NULL)) AS result_state
FROM job_runs GROUP BY run_id), cur AS (SELECT job_id, arg_max_null(name, change_time) AS name FROM job_names GROUP BY job_id)
SELECT r.job_id, cur.name, count(*) AS runs, count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMED_OUT')) AS failed_runs,
       (count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMED_OUT')))::DOUBLE / count(*) AS failure_rate
FROM runs r LEFT JOIN cur ON r.job_id = cur.job_id
WHERE start_time >= TIMESTAMPTZ '2026-12-31 12:00:00+00' - INTERVAL 30 DAY AND result_state IS NOT NULL
GROUP BY r.job_id, cur.name
