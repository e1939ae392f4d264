WITH results AS {{filter_optional_criteria}}
SELECT * FROM {{displayed results}}
ORDER BY release_year DESC NULLS FIRST, movie_id, genre, director_name
