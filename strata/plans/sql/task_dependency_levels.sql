-- Depth of each task of a job's latest graph; null on and downstream of cycles; dangling dependency names.
WITH RECURSIVE latest AS (
  SELECT DISTINCT job_id, task_key, depends_on_keys FROM job_tasks t
  WHERE change_time = (SELECT max(change_time) FROM job_tasks t2 WHERE t2.job_id = t.job_id)),
nodes AS (SELECT DISTINCT job_id, task_key FROM latest),
named AS (SELECT DISTINCT job_id, task_key, unnest(depends_on_keys) AS dep FROM latest),
edges AS (SELECT * FROM named n WHERE EXISTS (SELECT 1 FROM nodes m WHERE m.job_id = n.job_id AND m.task_key = n.dep)),
dangling AS (
  SELECT job_id, task_key, count(DISTINCT dep) AS d FROM named n
  WHERE NOT EXISTS (SELECT 1 FROM nodes m WHERE m.job_id = n.job_id AND m.task_key = n.dep) GROUP BY ALL),
reach(job_id, task_key, dep) AS (
  SELECT job_id, task_key, dep FROM edges
  UNION
  SELECT r.job_id, r.task_key, e.dep FROM reach r JOIN edges e ON e.job_id = r.job_id AND e.task_key = r.dep),
tainted AS (
  SELECT DISTINCT r.job_id, r.task_key FROM reach r
  WHERE EXISTS (SELECT 1 FROM reach c WHERE c.job_id = r.job_id AND c.task_key = r.dep AND c.dep = r.dep)),
clean_edges AS (SELECT * FROM edges e WHERE NOT EXISTS (SELECT 1 FROM tainted t WHERE t.job_id = e.job_id AND t.task_key = e.task_key)),
depth(job_id, task_key, len) AS (
  SELECT job_id, task_key, 0 FROM nodes n WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.job_id = n.job_id AND e.task_key = n.task_key)
  UNION
  SELECT e.job_id, e.task_key, d.len + 1 FROM clean_edges e JOIN depth d ON d.job_id = e.job_id AND d.task_key = e.dep)
SELECT n.job_id, n.task_key,
       CASE WHEN t.task_key IS NULL THEN CAST((SELECT max(len) FROM depth d WHERE d.job_id = n.job_id AND d.task_key = n.task_key) AS INTEGER) END AS level,
       CAST(coalesce(g.d, 0) AS INTEGER) AS dangling
FROM nodes n
LEFT JOIN tainted t ON t.job_id = n.job_id AND t.task_key = n.task_key
LEFT JOIN dangling g ON g.job_id = n.job_id AND g.task_key = n.task_key
