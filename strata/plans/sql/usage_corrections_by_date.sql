-- Per usage date over distinct records: original, retracted and restated quantity, the net and the corrections.
SELECT usage_date,
       CAST(coalesce(sum(usage_quantity) FILTER (WHERE record_type = 'ORIGINAL'), 0) AS DECIMAL(28,2)) AS original,
       CAST(coalesce(sum(usage_quantity) FILTER (WHERE record_type = 'RETRACTION'), 0) AS DECIMAL(28,2)) AS retracted,
       CAST(coalesce(sum(usage_quantity) FILTER (WHERE record_type = 'RESTATEMENT'), 0) AS DECIMAL(28,2)) AS restated,
       CAST(sum(usage_quantity) AS DECIMAL(28,2)) AS net,
       count(*) FILTER (WHERE record_type = 'RETRACTION') AS corrections
FROM (SELECT DISTINCT ON (record_id) * FROM usage_records) GROUP BY usage_date
