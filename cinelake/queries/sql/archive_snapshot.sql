SELECT * REPLACE (coalesce(body, '') AS body)
FROM {{current_files}}
JOIN (
    SELECT load_date, strftime(max(uploaded_at), 'json_data_%Y%m%d%H%M%S') AS snapshot
    FROM lake_files GROUP BY load_date
) USING (load_date)
