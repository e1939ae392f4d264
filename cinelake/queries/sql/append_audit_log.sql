SELECT * EXCLUDE (executed_by) FROM etl_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) + 1 FROM etl_log), max(load_date),
       (SELECT CAST(count(*) AS INTEGER) FROM {{load_warehouse}}), 'SUCCESS'
FROM lake_files
HAVING count(*) > 0
