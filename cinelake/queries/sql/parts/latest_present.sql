last(@ ORDER BY time_craw, crawl_date, page, page_index)
    FILTER (@ NOT IN ('', '[]', '-', ' -', 'N/A', 'NaN'))
