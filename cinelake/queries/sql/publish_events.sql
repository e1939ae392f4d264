SELECT topic, topic || strftime(ts, '_%Y%m%d%H%M%S') AS msg_key, topic AS status,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS sent_for, source
FROM (
    SELECT 'new_data' AS topic, min(ts) AS ts, 'etl_process' AS source
    FROM task_events WHERE task_id = 'load_to_datalake' AND status = 'success' GROUP BY run_id
    UNION ALL
    SELECT 'update_warehouse', CAST(execution_date AS TIMESTAMP), 'update_process'
    FROM etl_log WHERE status = 'SUCCESS'
)
