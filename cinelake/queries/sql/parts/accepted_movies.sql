WITH violations AS {{check_constraints}},
members AS (
    SELECT * REPLACE (TRY_CAST(id AS BIGINT) AS id), load_date AS batch_day
    FROM {{scan_json_lake}}
    WHERE load_date IN (SELECT * FROM @)
      AND upload_id NOT IN (SELECT upload_id FROM violations WHERE rule NOT LIKE 'long%')
), typed AS {{parsed members}}
SELECT * FROM {{filled typed}}
WHERE upload_id NOT IN (SELECT upload_id FROM violations)
QUALIFY load_date = min(load_date) OVER (PARTITION BY id)
