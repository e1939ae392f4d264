WITH due AS (
    SELECT load_date FROM lake_files
    EXCEPT SELECT execution_date FROM etl_log WHERE status = 'SUCCESS'
), accepted AS {{accepted_movies due}},
movies AS (
    SELECT *, NULL AS added FROM movie_info
    UNION ALL
    SELECT p.*, load_date FROM {{parent_rows accepted}} p JOIN accepted ON id = movie_id
    WHERE id NOT IN (SELECT movie_id FROM movie_info)
), directors AS (
    SELECT *, NULL AS added FROM director_info
    UNION ALL
    SELECT id, director, load_date FROM accepted WHERE id NOT IN (SELECT movie_id FROM director_info)
), genres AS (
    SELECT *, NULL AS added FROM movie_genres
    UNION ALL
    SELECT id, trim(unnest(string_split(genre, ',')), ' '), load_date FROM accepted
    WHERE id NOT IN (SELECT movie_id FROM movie_genres)
)
SELECT movie_id, name, release_year, language, score, runtime_minutes, status, budget, revenue,
       image, overview, director_name, genre,
       strftime(greatest(m.added, d.added, g.added), 'update_warehouse_%Y%m%d000000') AS msg_key
FROM movies m JOIN genres g USING (movie_id) JOIN directors d USING (movie_id)
WHERE msg_key IS NOT NULL
