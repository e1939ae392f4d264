SELECT genre, {{decade release_year}} AS decade,
       CAST(row_number() OVER (
           PARTITION BY genre, {{decade release_year}}
           ORDER BY score DESC, release_year DESC, movie_id) AS INTEGER) AS place,
       movie_id, name, release_year, score
FROM {{labelled_movies}}
WHERE status = 'Released' AND score > 0 AND release_year IS NOT NULL
QUALIFY place <= 10
