SELECT crawl_date,
       lag(crawl_date) OVER (ORDER BY crawl_date) AS previous_date,
       row_number() OVER (ORDER BY crawl_date) AS day_no
FROM (SELECT DISTINCT crawl_date FROM crawl_rows)
