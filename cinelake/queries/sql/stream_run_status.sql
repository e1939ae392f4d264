SELECT run_id, r.status, tasks, task_id AS last_task, ts AS last_ts,
       r.status = 'running' AND ts < (SELECT max(ts) FROM task_events) - INTERVAL 1 HOUR AS stalled
FROM {{run_status_rollup}} r JOIN task_events USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, event_id DESC) = 1
