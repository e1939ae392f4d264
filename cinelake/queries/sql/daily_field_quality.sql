WITH cells AS (
    FROM (SELECT * EXCLUDE (id, page, page_index, time_craw) FROM (SELECT DISTINCT * FROM crawl_rows))
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (crawl_date))))
), counts AS (
    SELECT crawl_date, field, count(*) AS row_count, count(*) - count({{present cell}}) AS missing
    FROM cells GROUP BY ALL
)
SELECT *, 100 * missing / row_count AS missing_pct,
       lag(100 * missing / row_count) OVER days AS previous_pct,
       coalesce(5 * (missing * lag(row_count) OVER days - lag(missing) OVER days * row_count)
                > row_count * lag(row_count) OVER days, false) AS jumped
FROM counts
WINDOW days AS (PARTITION BY field ORDER BY crawl_date)
