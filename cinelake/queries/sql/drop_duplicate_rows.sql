SELECT DISTINCT crawl_date, * EXCLUDE (page, page_index, time_craw, crawl_date)
FROM {{nullify_sentinels}}
