WITH best AS (SELECT crawl_date, id, min(page) AS page FROM crawl_rows GROUP BY ALL)
SELECT d.crawl_date,
       CAST(row_number() OVER (
           PARTITION BY d.crawl_date ORDER BY p.page - b.page DESC, b.page, b.id) AS INTEGER) AS place,
       b.id, b.page AS best_page, p.page AS previous_page, p.page - b.page AS climb
FROM {{crawl_days}} d
JOIN best b ON b.crawl_date = d.crawl_date
JOIN best p ON p.crawl_date = d.previous_date AND p.id = b.id AND p.page > b.page
QUALIFY place <= 20
