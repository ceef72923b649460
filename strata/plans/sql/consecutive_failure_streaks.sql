-- Streaks of three or more consecutive failed runs of a job.
WITH runs AS (SELECT run_id, min(job_id) AS job_id, min(period_start_time) AS start_time, max(period_end_time) AS end_time,
       CAST(floor((epoch_us(max(period_end_time)) - epoch_us(min(period_start_time))) / 1000000) AS BIGINT) AS duration_seconds,
       count(DISTINCT period_start_time) AS slices,
       (arg_max(result_state, (period_start_time, result_state)) FILTER (WHERE result_state IS NOT NULL)) AS result_state
FROM job_runs GROUP BY run_id),
f AS (SELECT job_id, run_id, start_time, result_state IN ('FAILED', 'TIMED_OUT') AS failed,
             row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id)
             - row_number() OVER (PARTITION BY job_id, result_state IN ('FAILED', 'TIMED_OUT') ORDER BY start_time, run_id) AS island
      FROM runs WHERE result_state IS NOT NULL)
SELECT job_id, arg_min(run_id, (start_time, run_id)) AS first_run_id, min(start_time) AS streak_start,
       max(start_time) AS streak_end, count(*) AS runs
FROM f WHERE failed GROUP BY job_id, island HAVING count(*) >= 3
