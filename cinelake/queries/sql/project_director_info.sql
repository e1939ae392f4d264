SELECT id AS movie_id, director AS director_name FROM {{clean_movies}}
