WITH marked AS (
    SELECT *, movie_id IN (SELECT movie_id FROM movie_info WHERE status = 'Shelved') AS gone
    FROM (
        SELECT 'movie_info' AS table_name, movie_id FROM movie_info
        UNION ALL SELECT 'director_info', movie_id FROM director_info
        UNION ALL SELECT 'movie_genres', movie_id FROM movie_genres)
)
SELECT table_name, count(movie_id) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (NOT gone) AS rows_after,
       count(DISTINCT movie_id) FILTER (NOT gone) AS movies_after
FROM (VALUES ('movie_info'), ('director_info'), ('movie_genres')) names (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
