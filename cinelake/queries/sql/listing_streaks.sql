SELECT id, min(crawl_date) AS first_date, max(crawl_date) AS last_date,
       count(DISTINCT crawl_date) AS crawls, min(page) AS best_page,
       last_date = (SELECT max(crawl_date) FROM crawl_rows) AS ongoing
FROM (
    SELECT *, day_no - dense_rank() OVER (PARTITION BY id ORDER BY crawl_date) AS streak
    FROM crawl_rows JOIN {{crawl_days}} USING (crawl_date)
)
GROUP BY id, streak
