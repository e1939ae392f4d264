WITH opened AS (
    SELECT *, count(*) OVER (PARTITION BY movie) AS visitors
    FROM (SELECT DISTINCT visitor_id, opened_movie_id AS movie FROM search_requests
          WHERE visitor_id IS NOT NULL AND opened_movie_id IS NOT NULL)
)
SELECT a.movie AS movie_id,
       CAST(row_number() OVER (PARTITION BY a.movie ORDER BY count(*) DESC, b.movie) AS INTEGER) AS place,
       b.movie AS other_id, count(*) AS shared, count(*) / sqrt(a.visitors * b.visitors) AS similarity
FROM opened a JOIN opened b ON a.visitor_id = b.visitor_id AND a.movie <> b.movie
GROUP BY a.movie, b.movie, a.visitors, b.visitors
HAVING count(*) >= 2
QUALIFY place <= 5
