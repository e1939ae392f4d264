WITH members AS (
    SELECT DISTINCT CAST(rolled_up AS INTEGER) AS rolled_up,
           CASE WHEN rolled_up & 4 = 0 THEN coalesce(genre, 'N/A') END AS genre,
           CASE WHEN rolled_up & 2 = 0 THEN language END AS language,
           CASE WHEN rolled_up & 1 = 0 THEN {{decade release_year}} END AS decade,
           movie_id, score, runtime_minutes, budget, revenue
    FROM (SELECT *, unnest(range(8)) AS rolled_up FROM movie_info LEFT JOIN movie_genres USING (movie_id))
)
SELECT rolled_up, genre, language, decade, count(*) AS movies, count(*) FILTER (score > 0) AS rated,
       avg(score) FILTER (score > 0) AS avg_score, avg(runtime_minutes) AS avg_runtime_h,
       sum(budget) AS total_budget, sum(revenue) AS total_revenue
FROM members
GROUP BY ALL
