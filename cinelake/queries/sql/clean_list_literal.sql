SELECT crawl_date, page, page_index, genre, regexp_replace(genre, '[\[\]'']', '', 'g') AS genres
FROM crawl_rows
