SELECT p.*,
       coalesce((SELECT string_agg(director_name, '|' ORDER BY director_name)
                 FROM director_info d WHERE d.movie_id = a.id), a.director) AS directors,
       coalesce((SELECT string_agg(g.genre, '|' ORDER BY g.genre)
                 FROM movie_genres g WHERE g.movie_id = a.id),
                array_to_string(list_sort(list_transform(
                    string_split(a.genre, ','), lambda piece: trim(piece, ' '))), '|')) AS genres,
       a.load_date
FROM {{parent_rows accepted}} p JOIN accepted a ON a.id = p.movie_id
WHERE a.id NOT IN (SELECT movie_id FROM movie_info)
