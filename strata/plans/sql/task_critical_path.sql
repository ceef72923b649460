-- Per job run: total task time and the longest chain of dependent task times; null when the job's graph has a cycle.
WITH RECURSIVE latest AS (
  SELECT DISTINCT job_id, task_key, depends_on_keys FROM job_tasks t
  WHERE change_time = (SELECT max(change_time) FROM job_tasks t2 WHERE t2.job_id = t.job_id)),
nodes AS (SELECT DISTINCT job_id, task_key FROM latest),
named AS (SELECT DISTINCT job_id, task_key, unnest(depends_on_keys) AS dep FROM latest),
edges AS (SELECT * FROM named n WHERE EXISTS (SELECT 1 FROM nodes m WHERE m.job_id = n.job_id AND m.task_key = n.dep)),
reach(job_id, task_key, dep) AS (
  SELECT job_id, task_key, dep FROM edges
  UNION
  SELECT r.job_id, r.task_key, e.dep FROM reach r JOIN edges e ON e.job_id = r.job_id AND e.task_key = r.dep),
cyclic AS (SELECT DISTINCT job_id FROM reach WHERE task_key = dep),
task_summary AS (
  SELECT run_id, min(job_id) AS job_id, min(job_run_id) AS job_run_id, min(task_key) AS task_key,
         sum(execution_duration_seconds) AS execution_seconds
  FROM (SELECT DISTINCT * FROM task_runs) GROUP BY run_id),
ran AS (SELECT job_run_id, task_key, min(job_id) AS job_id, sum(coalesce(execution_seconds, 0)) AS t FROM task_summary GROUP BY ALL),
runs AS (SELECT job_run_id, min(job_id) AS job_id, CAST(sum(t) AS BIGINT) AS total_seconds FROM ran GROUP BY ALL),
run_nodes AS (
  SELECT r.job_run_id, n.task_key FROM runs r JOIN nodes n ON n.job_id = r.job_id
  UNION
  SELECT job_run_id, task_key FROM ran),
timed AS (
  SELECT rn.job_run_id, rn.task_key, coalesce(ran.t, 0) AS t, r.job_id
  FROM run_nodes rn JOIN runs r ON r.job_run_id = rn.job_run_id
  LEFT JOIN ran ON ran.job_run_id = rn.job_run_id AND ran.task_key = rn.task_key),
run_edges AS (
  SELECT tm.job_run_id, e.task_key, e.dep FROM timed tm JOIN edges e ON e.job_id = tm.job_id AND e.task_key = tm.task_key
  WHERE tm.job_id NOT IN (SELECT job_id FROM cyclic)),
chain(job_run_id, task_key, total) AS (
  SELECT tm.job_run_id, tm.task_key, tm.t FROM timed tm
  WHERE NOT EXISTS (SELECT 1 FROM run_edges e WHERE e.job_run_id = tm.job_run_id AND e.task_key = tm.task_key)
  UNION
  SELECT e.job_run_id, e.task_key, c.total + tm.t
  FROM run_edges e JOIN chain c ON c.job_run_id = e.job_run_id AND c.task_key = e.dep
  JOIN timed tm ON tm.job_run_id = e.job_run_id AND tm.task_key = e.task_key)
SELECT r.job_run_id, r.job_id, r.total_seconds,
       CASE WHEN r.job_id IN (SELECT job_id FROM cyclic) THEN NULL
            ELSE CAST((SELECT max(total) FROM chain c WHERE c.job_run_id = r.job_run_id) AS BIGINT) END AS critical_seconds
FROM runs r
