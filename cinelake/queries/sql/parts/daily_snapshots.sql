SELECT * FROM crawl_rows
QUALIFY row_number() OVER (
    PARTITION BY crawl_date, id ORDER BY time_craw DESC, page DESC, page_index DESC) = 1
