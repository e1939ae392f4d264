SELECT *, count(*) - 1 AS repeats
FROM (
    SELECT {{not_blank name}} AS name, {{not_blank released_year}} AS released_year,
           {{not_blank genre}} AS genre, {{not_blank director}} AS director,
           {{not_blank runtime}} AS runtime, {{not_blank score}} AS score,
           {{not_blank status}} AS status, {{not_blank language}} AS language,
           {{not_blank budget}} AS budget, {{not_blank revenue}} AS revenue
    FROM notebook_movies
)
GROUP BY ALL
HAVING count(*) > 1
