SELECT * EXCLUDE (page, page_index, time_craw),
       CAST(json_object('page', page, 'index', page_index,
                        'time_craw', strftime(time_craw, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) AS metadata
FROM crawl_rows
