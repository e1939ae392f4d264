SELECT load_date, batch, file_name, upload_id, file_name LIKE '%.json' AS landed, snapshot, body
FROM {{archive_snapshot}}
