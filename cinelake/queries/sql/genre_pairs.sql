WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM {{labelled_movies}})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies,
       count(*) * (SELECT count(DISTINCT movie_id) FROM pairs) / (a.size * b.size) AS lift,
       avg(a.score) FILTER (a.score > 0) AS avg_score
FROM pairs a JOIN pairs b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
