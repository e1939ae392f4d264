SELECT id AS movie_id, name, release_year, coalesce(runtime_h, 0) AS runtime_minutes,
       coalesce(score, 0) AS score, status, language, coalesce(budget_usd, 0) AS budget,
       coalesce(revenue_usd, 0) AS revenue, image, overview
FROM @
