SELECT crawl_date, page, page_index, id,
       row_number() OVER (PARTITION BY crawl_date ORDER BY page, page_index) AS record_no,
       (record_no - 1) // 20 + 1 AS batch
FROM crawl_rows
