SELECT id AS movie_id, trim(unnest(string_split(genre, ',')), ' ') AS genre FROM {{clean_movies}}
