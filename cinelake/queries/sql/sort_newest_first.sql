SELECT * FROM {{join_catalog}} ORDER BY release_year DESC NULLS FIRST, movie_id, genre, director_name
