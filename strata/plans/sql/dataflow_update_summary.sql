-- Per pipeline: updates in the trailing 30 days by final state, latest state and current name.
WITH u AS (
  SELECT update_id, min(pipeline_id) AS pipeline_id, min(period_start_time) AS start,
         (arg_max(result_state, (period_start_time, result_state)) FILTER (WHERE result_state IS NOT NULL)) AS state
  FROM pipeline_updates GROUP BY update_id),
cur AS (SELECT pipeline_id, arg_max_null(name, change_time) AS name FROM pipeline_names GROUP BY pipeline_id)
SELECT u.pipeline_id, cur.name, count(*) AS updates,
       count(*) FILTER (WHERE state = 'COMPLETED') AS completed, count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'CANCELED') AS canceled, arg_max_null(state, (start, update_id)) AS last_state
FROM u LEFT JOIN cur ON u.pipeline_id = cur.pipeline_id
WHERE start >= TIMESTAMPTZ '2026-12-31 12:00:00+00' - INTERVAL 30 DAY
GROUP BY u.pipeline_id, cur.name
