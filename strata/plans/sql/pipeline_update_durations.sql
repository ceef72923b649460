-- Per pipeline: finished updates and their mean and longest duration in seconds, with the current name.
WITH u AS (
  SELECT update_id, min(pipeline_id) AS pipeline_id,
         (epoch_us(max(period_end_time)) - epoch_us(min(period_start_time))) / 1000000.0 AS seconds,
         (arg_max(result_state, (period_start_time, result_state)) FILTER (WHERE result_state IS NOT NULL)) AS state
  FROM pipeline_updates GROUP BY update_id),
cur AS (SELECT pipeline_id, arg_max_null(name, change_time) AS name FROM pipeline_names GROUP BY pipeline_id)
SELECT u.pipeline_id, cur.name, count(*) AS updates, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM u LEFT JOIN cur ON cur.pipeline_id = u.pipeline_id
WHERE state IS NOT NULL GROUP BY u.pipeline_id, cur.name
