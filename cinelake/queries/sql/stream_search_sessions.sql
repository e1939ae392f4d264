WITH gaps AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY visitor_id ORDER BY requested_at)
              > INTERVAL 30 MINUTE AS breaks
    FROM (SELECT DISTINCT * FROM search_requests WHERE visitor_id IS NOT NULL)
)
SELECT visitor_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS requests, count(DISTINCT opened_movie_id) AS movies_opened
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY visitor_id ORDER BY requested_at) AS session
    FROM gaps
)
GROUP BY visitor_id, session
