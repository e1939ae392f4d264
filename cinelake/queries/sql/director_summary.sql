WITH films AS (
    SELECT * FROM (SELECT DISTINCT * FROM director_info WHERE director_name <> 'N/A')
    JOIN movie_info USING (movie_id)
), genres AS (
    SELECT director_name, genre, count(*) AS n
    FROM films JOIN {{labelled_movies}} USING (movie_id) GROUP BY ALL
)
SELECT director_name, count(*) AS movies, min(release_year) AS first_year,
       max(release_year) AS last_year, avg(score) FILTER (score > 0) AS avg_score,
       first(movie_id ORDER BY score DESC, movie_id) FILTER (score > 0) AS best_movie_id,
       (SELECT first(genre ORDER BY n DESC, genre) FROM genres g
        WHERE g.director_name = f.director_name) AS main_genre
FROM films f
GROUP BY director_name
