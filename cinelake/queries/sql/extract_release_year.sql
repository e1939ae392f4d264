SELECT crawl_date, page, page_index, release_year,
       TRY_CAST(regexp_extract(release_year, '[0-9]{4}') AS INTEGER) AS year
FROM crawl_rows
