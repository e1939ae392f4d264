WITH pairs AS (SELECT * FROM {{labelled_movies}} WHERE release_year IS NOT NULL)
SELECT genre, release_year, count(*) AS movies,
       count(*) / (SELECT count(DISTINCT movie_id) FROM pairs o WHERE o.release_year = p.release_year)
           AS share,
       avg(score) FILTER (score > 0) AS avg_score,
       (SELECT count(*) FROM pairs o WHERE o.genre = p.genre AND o.release_year = p.release_year - 1)
           AS previous_year_movies,
       (SELECT count(*) FROM pairs o
        WHERE o.genre = p.genre AND p.release_year - o.release_year BETWEEN 0 AND 4)
           AS five_year_movies
FROM pairs p
GROUP BY genre, release_year
