WITH results AS (SELECT * FROM {{join_catalog}} WHERE score >= 70 AND runtime_minutes <= 2)
SELECT 'genre' AS facet, genre AS choice, count(DISTINCT movie_id) AS movies
FROM results WHERE language = 'Veltish' GROUP BY genre
UNION ALL
SELECT 'language', language, count(DISTINCT movie_id)
FROM results WHERE genre = 'Drama' GROUP BY language
UNION ALL
SELECT 'release_year', CAST(release_year AS VARCHAR), count(DISTINCT movie_id)
FROM results WHERE genre = 'Drama' AND language = 'Veltish' AND release_year IS NOT NULL
GROUP BY release_year
