SELECT * FROM lake_files
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY load_date, batch, file_name)
