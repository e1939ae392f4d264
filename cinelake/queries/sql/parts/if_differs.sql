CASE WHEN newer.@ IS DISTINCT FROM older.@ THEN '@' END
