{{table_shape crawl_rows}}
UNION ALL {{table_shape notebook_movies}}
UNION ALL {{table_shape movie_info}}
