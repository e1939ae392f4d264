WITH kept AS {{drop_duplicate_rows}},
typed AS (SELECT *, crawl_date AS batch_day FROM {{parsed kept}})
SELECT crawl_date, id, name, release_year, genre, score, director, status, language, image,
       overview, runtime_h, budget_usd, revenue_usd
FROM {{filled typed}}
