-- Daily usage per compute type and in total.
SELECT usage_date,
       CAST(coalesce(sum(usage_quantity) FILTER (WHERE sku_name = 'JOBS_COMPUTE'), 0) AS DECIMAL(28,2)) AS jobs_compute,
       CAST(coalesce(sum(usage_quantity) FILTER (WHERE sku_name = 'PIPELINE_COMPUTE'), 0) AS DECIMAL(28,2)) AS pipeline_compute,
       CAST(coalesce(sum(usage_quantity) FILTER (WHERE sku_name = 'SQL_COMPUTE'), 0) AS DECIMAL(28,2)) AS sql_compute,
       CAST(coalesce(sum(usage_quantity) FILTER (WHERE sku_name = 'ALL_PURPOSE_COMPUTE'), 0) AS DECIMAL(28,2)) AS all_purpose_compute,
       CAST(sum(usage_quantity) AS DECIMAL(28,2)) AS total
FROM usage_records GROUP BY usage_date
