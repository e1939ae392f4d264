SELECT row_number() OVER (
           ORDER BY release_year DESC NULLS FIRST, movie_id, genre, director_name) - 1 AS row_no,
       movie_id, name, release_year, language, score, overview, director_name, genre
FROM {{join_catalog}}
QUALIFY row_no < 5 OR row_no = 100
