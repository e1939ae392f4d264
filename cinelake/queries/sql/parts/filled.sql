SELECT b.* REPLACE (
           coalesce(name, 'N/A') AS name,
           coalesce(genre, 'N/A') AS genre,
           coalesce(director, 'N/A') AS director,
           coalesce(status, 'N/A') AS status,
           coalesce(language, 'N/A') AS language,
           coalesce(image, 'N/A') AS image,
           coalesce(overview, 'N/A') AS overview,
           coalesce(release_year, commonest) AS release_year,
           coalesce(score, avg(score) OVER same_day) AS score,
           coalesce(runtime_h, avg(runtime_h) OVER same_day) AS runtime_h,
           coalesce(budget_usd, avg(budget_usd) OVER same_day) AS budget_usd,
           coalesce(revenue_usd, avg(revenue_usd) OVER same_day) AS revenue_usd)
FROM @ b
LEFT JOIN (
    SELECT batch_day, release_year AS commonest
    FROM @ WHERE release_year IS NOT NULL
    GROUP BY batch_day, release_year
    QUALIFY row_number() OVER (PARTITION BY batch_day ORDER BY count(*) DESC, release_year) = 1
) USING (batch_day)
WINDOW same_day AS (PARTITION BY b.batch_day)
