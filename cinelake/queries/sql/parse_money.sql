SELECT crawl_date, page, page_index, budget, revenue,
       {{dollars budget}} AS budget_usd, {{dollars revenue}} AS revenue_usd
FROM crawl_rows
