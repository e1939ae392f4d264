SELECT * FROM crawl_rows
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY time_craw DESC, crawl_date DESC, page DESC, page_index DESC) = 1
