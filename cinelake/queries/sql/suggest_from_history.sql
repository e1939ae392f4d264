WITH history AS (
    SELECT DISTINCT visitor_id, movie_id
    FROM search_requests JOIN movie_info ON movie_id = opened_movie_id WHERE visitor_id IS NOT NULL
), movies AS (
    SELECT *, (SELECT count(*) FROM history h WHERE h.movie_id = m.movie_id) AS audience
    FROM {{labelled_movies}} m
), favourites AS (
    SELECT visitor_id, genre FROM history JOIN movies USING (movie_id) GROUP BY visitor_id, genre
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY count(*) DESC, genre) = 1
)
SELECT visitor_id,
       CAST(row_number() OVER (
           PARTITION BY visitor_id ORDER BY audience DESC, score DESC, movie_id) AS INTEGER) AS place,
       movie_id, genre, audience
FROM favourites JOIN movies USING (genre) ANTI JOIN history USING (visitor_id, movie_id)
QUALIFY place <= 5
