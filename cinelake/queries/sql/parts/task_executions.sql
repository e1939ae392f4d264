SELECT run_id, task_id, last(status ORDER BY ts, event_id) AS state,
       last(error ORDER BY ts, event_id) AS last_error, min(ts) AS first_ts, max(ts) AS last_ts,
       min(ts) FILTER (status = 'running') AS first_start,
       max(ts) FILTER (status = 'running') AS last_start, bool_or(status = 'failed') AS ever_failed
FROM task_events
GROUP BY run_id, task_id
