-- Task runs more than five median absolute deviations from the median of their job's task (groups of 10 or more).
WITH s AS (
  SELECT run_id, min(job_id) AS job_id, min(task_key) AS task_key, sum(execution_duration_seconds) AS execution_seconds
  FROM (SELECT DISTINCT * FROM task_runs) GROUP BY run_id),
p AS (SELECT * FROM s WHERE execution_seconds IS NOT NULL),
c AS (SELECT job_id, task_key, median(execution_seconds) AS med FROM p GROUP BY ALL HAVING count(*) >= 10),
d AS (SELECT p.*, c.med, abs(p.execution_seconds - c.med) AS dev FROM p JOIN c USING (job_id, task_key)),
m AS (SELECT job_id, task_key, median(dev) AS mad FROM d GROUP BY ALL)
SELECT run_id, job_id, task_key, CAST(execution_seconds AS BIGINT) AS execution_seconds,
       CAST(med AS DOUBLE) AS median_seconds, CAST(mad AS DOUBLE) AS mad_seconds
FROM d JOIN m USING (job_id, task_key) WHERE mad > 0 AND dev > 5 * mad
