-- Usage per job over all time with the job's current name.
WITH cur AS (SELECT job_id, arg_max_null(name, change_time) AS name FROM job_names GROUP BY job_id)
SELECT u.usage_metadata.job_id AS job_id, cur.name, CAST(sum(usage_quantity) AS DECIMAL(28,2)) AS total_usage, count(*) AS records
FROM usage_records u LEFT JOIN cur ON u.usage_metadata.job_id = cur.job_id
WHERE u.usage_metadata.job_id IS NOT NULL
GROUP BY ALL
