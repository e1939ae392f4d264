WITH newest AS (SELECT max(load_date) FROM lake_files),
accepted AS {{accepted_movies newest}}
SELECT * EXCLUDE (load_date) FROM {{added_movies}}
