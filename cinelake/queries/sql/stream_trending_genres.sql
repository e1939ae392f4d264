WITH opened AS (
    SELECT genre,
           time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT request_id, requested_at, opened_movie_id FROM search_requests)
    JOIN (SELECT DISTINCT * FROM movie_genres WHERE genre <> 'N/A') ON movie_id = opened_movie_id
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, genre) AS INTEGER)
           AS place,
       genre, count(*) AS openings
FROM opened
GROUP BY window_start, genre
QUALIFY place <= 3
