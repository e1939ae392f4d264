SELECT date_trunc('hour', time_craw) AS hour_start, count(*) AS row_count,
       count(DISTINCT id) AS movies, count(DISTINCT (crawl_date, page)) AS page_count,
       count(*) FILTER ({{present runtime}} IS NULL OR {{present score}} IS NULL) AS incomplete
FROM (SELECT DISTINCT * FROM crawl_rows)
GROUP BY hour_start
