-- Daily usage of the watched jobs or pipeline from 30 days before 2026-12-31.
SELECT usage_date, CAST(sum(usage_quantity) AS DECIMAL(28,2)) AS total_usage
FROM usage_records
WHERE usage_date >= DATE '2026-12-01'
  AND (usage_metadata.job_id IN ('900000000031337', '900000000062674', '900000000125348')
       OR usage_metadata.pipeline_id IN ('5e1f0c2a-7b3d-4c8e-9a61-2f4b8d0c1e77'))
GROUP BY usage_date ORDER BY usage_date
