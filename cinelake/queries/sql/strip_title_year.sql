SELECT crawl_date, page, page_index, name, regexp_replace(name, '\([0-9]{4}\)$', '') AS title
FROM crawl_rows
