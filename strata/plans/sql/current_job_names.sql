-- Latest name of every job and the number of distinct names it had.
SELECT job_id, arg_max_null(name, change_time) AS name, max(change_time) AS change_time, count(DISTINCT name) AS names_seen
FROM job_names GROUP BY job_id
