SELECT '@' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_no,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM @) AS row_count, CAST(count(*) OVER () AS INTEGER) AS column_count,
       non_null
FROM information_schema.columns
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM @) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    USING (column_name)
WHERE table_name = '@'
