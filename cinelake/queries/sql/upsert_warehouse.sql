WITH latest AS {{latest_crawl_rows}},
sound AS (
    SELECT * FROM {{parsed latest}}
    WHERE (length(name) > 255 OR length(status) > 50 OR length(language) > 50) IS NOT TRUE
)
SELECT m.movie_id, m.name, m.release_year, m.runtime_minutes, coalesce(c.score, m.score) AS score,
       coalesce(c.status, m.status) AS status, m.language, coalesce(budget_usd, budget) AS budget,
       coalesce(revenue_usd, revenue) AS revenue, m.image, m.overview,
       CASE WHEN c.score <> m.score OR c.status <> m.status OR budget_usd <> m.budget
                 OR revenue_usd <> m.revenue THEN 'updated' ELSE 'unchanged' END AS action
FROM movie_info m LEFT JOIN sound c ON c.id = m.movie_id
UNION ALL
SELECT id, coalesce(name, 'N/A'), release_year, coalesce(runtime_h, 0), coalesce(score, 0),
       coalesce(status, 'N/A'), coalesce(language, 'N/A'), coalesce(budget_usd, 0),
       coalesce(revenue_usd, 0), coalesce(image, 'N/A'), coalesce(overview, 'N/A'), 'inserted'
FROM sound WHERE id NOT IN (SELECT movie_id FROM movie_info)
