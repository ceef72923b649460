-- Usage per pipeline over all time with the pipeline's current name.
WITH cur AS (SELECT pipeline_id, arg_max_null(name, change_time) AS name FROM pipeline_names GROUP BY pipeline_id)
SELECT u.usage_metadata.pipeline_id AS pipeline_id, cur.name, CAST(sum(usage_quantity) AS DECIMAL(28,2)) AS total_usage, count(*) AS records
FROM usage_records u LEFT JOIN cur ON u.usage_metadata.pipeline_id = cur.pipeline_id
WHERE u.usage_metadata.pipeline_id IS NOT NULL
GROUP BY ALL
