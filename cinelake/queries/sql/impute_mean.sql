WITH kept AS {{drop_duplicate_rows}},
means AS (
    SELECT crawl_date, avg(runtime_h) AS runtime_h, avg(score) AS score,
           avg(budget_usd) AS budget_usd, avg(revenue_usd) AS revenue_usd
    FROM {{parsed kept}} GROUP BY crawl_date
)
SELECT crawl_date, page, page_index, id,
       coalesce(own.runtime_h, means.runtime_h) AS runtime_h,
       coalesce(own.score, means.score) AS score,
       coalesce(own.budget_usd, means.budget_usd) AS budget_usd,
       coalesce(own.revenue_usd, means.revenue_usd) AS revenue_usd
FROM {{parsed crawl_rows}} own JOIN means USING (crawl_date)
