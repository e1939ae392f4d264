SELECT 'movie_info' AS table_name,
       'movie_id,name,release_year,runtime_minutes,score,status,language,budget,revenue,image,overview'
           AS column_names,
       count(*) AS row_count, count(DISTINCT t) AS distinct_rows, count(DISTINCT movie_id) AS movies
FROM movie_info t
UNION ALL
SELECT 'director_info', 'movie_id,director_name', count(*), count(DISTINCT t), count(DISTINCT movie_id)
FROM director_info t
UNION ALL
SELECT 'movie_genres', 'movie_id,genre', count(*), count(DISTINCT t), count(DISTINCT movie_id)
FROM movie_genres t
