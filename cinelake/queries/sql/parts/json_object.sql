CASE WHEN json_valid(@) THEN CASE WHEN json_type(@) = 'OBJECT' THEN @ END END
