SELECT * REPLACE (coalesce(body, '') AS body) FROM {{current_files}} WHERE file_name LIKE '%.json'
