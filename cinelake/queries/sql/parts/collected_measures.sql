SELECT {{hours runtime}} AS runtime_h, {{number score}} AS score,
       {{dollars budget}} AS budget_usd, {{dollars revenue}} AS revenue_usd
FROM notebook_movies
