WITH cells AS (FROM notebook_movies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, row_count - count({{present cell}}) AS missing,
       100 * missing / nullif(row_count, 0) AS missing_pct, 2 * missing > row_count AS drop_advised
FROM {{table_shape notebook_movies}} LEFT JOIN cells USING (column_name)
GROUP BY column_name, row_count
