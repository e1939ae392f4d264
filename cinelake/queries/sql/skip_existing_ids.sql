SELECT DISTINCT id,
       concat_ws(',',
           CASE WHEN id NOT IN (SELECT movie_id FROM movie_info) THEN 'movie_info' END,
           CASE WHEN id NOT IN (SELECT movie_id FROM director_info) THEN 'director_info' END,
           CASE WHEN id NOT IN (SELECT movie_id FROM movie_genres) THEN 'movie_genres' END) AS lacking
FROM crawl_rows
WHERE id NOT IN (
    SELECT movie_id FROM movie_info
    INTERSECT SELECT movie_id FROM director_info
    INTERSECT SELECT movie_id FROM movie_genres)
