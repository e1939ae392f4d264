SELECT movie_id, name, release_year, language, score, runtime_minutes, status, budget, revenue,
       image, overview, director_name, genre
FROM movie_info JOIN movie_genres USING (movie_id) JOIN director_info USING (movie_id)
