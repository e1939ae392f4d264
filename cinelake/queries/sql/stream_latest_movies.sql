SELECT * FROM {{latest_crawl_rows}}
