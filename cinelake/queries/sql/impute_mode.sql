WITH kept AS {{drop_duplicate_rows}},
modes AS (
    SELECT crawl_date, release_year AS commonest FROM {{parsed kept}} WHERE release_year IS NOT NULL
    GROUP BY crawl_date, release_year
    QUALIFY row_number() OVER (PARTITION BY crawl_date ORDER BY count(*) DESC, release_year) = 1
)
SELECT crawl_date, page, page_index, id, coalesce(release_year, commonest) AS release_year
FROM {{parsed crawl_rows}} LEFT JOIN modes USING (crawl_date)
