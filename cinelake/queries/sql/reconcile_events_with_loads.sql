WITH facts AS (
    SELECT load_date, 'upload' AS kind, 0 AS n FROM lake_files
    UNION ALL SELECT CAST(event_time AS DATE), 'event', 0 FROM {{consume_events}} WHERE route = 'new_data'
    UNION ALL SELECT execution_date, 'log ' || status, num_records_processed FROM etl_log
)
SELECT load_date, count(*) FILTER (kind = 'upload') AS uploads,
       count(*) FILTER (kind = 'event') AS announcements,
       count(*) FILTER (kind = 'log SUCCESS') AS successes,
       count(*) FILTER (kind = 'log FAILED') AS failures,
       CAST(coalesce(sum(n) FILTER (kind = 'log SUCCESS'), 0) AS BIGINT) AS records,
       CASE WHEN successes > 0 THEN 'loaded' WHEN failures > 0 THEN 'failing'
            WHEN uploads = 0 THEN 'no_files' WHEN announcements = 0 THEN 'unannounced'
            ELSE 'waiting' END AS state
FROM facts
GROUP BY load_date
