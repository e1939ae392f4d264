SELECT DISTINCT crawl_date, page, page_index, id, name, release_year, genre, score, director,
       status, language, image, overview, runtime_h, budget_usd, revenue_usd
FROM {{parsed crawl_rows}}
