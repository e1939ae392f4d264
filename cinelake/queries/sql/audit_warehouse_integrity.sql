WITH children AS (
    SELECT 'director_info' AS table_name, movie_id, director_name AS value FROM director_info
    UNION ALL SELECT 'movie_genres', movie_id, genre FROM movie_genres
)
SELECT table_name, movie_id, 'orphan' AS rule, count(*) AS row_count
FROM children ANTI JOIN movie_info USING (movie_id) GROUP BY table_name, movie_id
UNION ALL
SELECT table_name, movie_id, 'repeated', count(*) - count(DISTINCT value)
FROM children GROUP BY table_name, movie_id HAVING count(*) > count(DISTINCT value)
UNION ALL
SELECT 'director_info', movie_id, 'missing', 0 FROM movie_info ANTI JOIN director_info USING (movie_id)
UNION ALL
SELECT 'movie_genres', movie_id, 'missing', 0 FROM movie_info ANTI JOIN movie_genres USING (movie_id)
