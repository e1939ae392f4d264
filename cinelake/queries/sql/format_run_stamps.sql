SELECT crawl_date AS load_date,
       strftime(max(time_craw), '%Y-%m-%d %H:%M:%S') AS run_time,
       strftime(max(time_craw), 'json_data_%Y%m%d%H%M%S') AS snapshot,
       strftime(max(time_craw), 'new_data_%Y%m%d%H%M%S') AS event_key
FROM crawl_rows
GROUP BY crawl_date
