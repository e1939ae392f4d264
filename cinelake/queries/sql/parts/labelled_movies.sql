SELECT * FROM movie_info
JOIN (SELECT DISTINCT * FROM movie_genres WHERE genre <> 'N/A') USING (movie_id)
