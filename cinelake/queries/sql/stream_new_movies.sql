SELECT id, time_craw AS first_seen, crawl_date, page, name,
       count(*) OVER (PARTITION BY id) AS sightings
FROM (SELECT DISTINCT * FROM crawl_rows) ANTI JOIN movie_info ON id = movie_id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY time_craw, crawl_date, page, page_index) = 1
