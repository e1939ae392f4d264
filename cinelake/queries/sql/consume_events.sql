SELECT event_id, topic, msg_key, doc ->> 'status' AS status, doc ->> 'source' AS source,
       CASE WHEN strftime(TRY_CAST(doc ->> 'timestamp' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                 = (doc ->> 'timestamp')
            THEN CAST(doc ->> 'timestamp' AS TIMESTAMP) END AS event_time,
       CASE WHEN doc IS NULL THEN 'undecodable' WHEN event_time IS NULL THEN 'bad_timestamp'
            ELSE topic END AS route
FROM (SELECT *, {{json_object msg_value}} AS doc FROM control_events)
WHERE topic IN ('new_data', 'update_warehouse')
