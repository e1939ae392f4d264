SELECT run_id,
       CASE WHEN succeeded + failed < tasks THEN 'running' WHEN failed > 0 THEN 'failed'
            ELSE 'success' END AS status,
       tasks, succeeded, failed, start_time, CASE WHEN status <> 'running' THEN last_ts END AS end_time,
       epoch(end_time - start_time) AS duration_s
FROM (
    SELECT run_id, count(*) AS tasks, count(*) FILTER (state = 'success') AS succeeded,
           count(*) FILTER (state = 'failed') AS failed, min(first_ts) AS start_time,
           max(last_ts) AS last_ts
    FROM {{task_executions}} GROUP BY run_id
)
