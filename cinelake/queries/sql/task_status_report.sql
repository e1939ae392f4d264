SELECT run_id, task_id,
       CASE WHEN state IN ('success', 'failed') THEN state ELSE 'running' END AS status,
       last_start AS start_time, CASE WHEN status <> 'running' THEN last_ts END AS end_time,
       epoch(end_time - start_time) AS duration_s,
       CASE WHEN state = 'failed' THEN last_error END AS error
FROM {{task_executions}}
