CASE WHEN @ NOT IN ('', 'N/A', 'NaN') THEN @ END
