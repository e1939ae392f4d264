WITH opened AS (
    SELECT visitor_id, opened_movie_id,
           CAST(requested_at AS DATE) <= CAST(max(requested_at) OVER () AS DATE) - 7 AS is_past
    FROM search_requests
    WHERE visitor_id IS NOT NULL AND opened_movie_id IN (SELECT movie_id FROM movie_info)
), search_requests AS (FROM opened WHERE is_past),
seen AS (SELECT DISTINCT visitor_id, opened_movie_id AS movie_id FROM search_requests),
targets AS (SELECT visitor_id, opened_movie_id AS movie_id FROM opened EXCEPT FROM seen),
judged AS (
    SELECT visitor_id, count(*) AS wanted FROM targets SEMI JOIN seen USING (visitor_id) GROUP BY ALL
), offers AS (
    SELECT 'genre' AS method, visitor_id, movie_id, place FROM {{suggest_from_history}}
    UNION ALL
    SELECT 'popular', visitor_id, movie_id,
           row_number() OVER (PARTITION BY visitor_id ORDER BY audience DESC, movie_id)
    FROM (FROM judged, (SELECT movie_id, count(*) AS audience FROM seen GROUP BY ALL))
    ANTI JOIN seen USING (visitor_id, movie_id)
    UNION ALL
    SELECT 'also_opened', visitor_id, movie_id,
           row_number() OVER (PARTITION BY visitor_id ORDER BY total DESC, movie_id)
    FROM (SELECT visitor_id, other_id AS movie_id, sum(shared) AS total
          FROM seen JOIN {{also_opened_movies}} USING (movie_id) GROUP BY visitor_id, other_id)
    ANTI JOIN seen USING (visitor_id, movie_id)
), outcomes AS (
    SELECT method, visitor_id, count(hit) AS found, max(hit / place) AS best
    FROM offers LEFT JOIN (SELECT *, 1 AS hit FROM targets) USING (visitor_id, movie_id)
    WHERE place <= 5 GROUP BY ALL
)
SELECT method, count(wanted) AS visitors, count(found) AS served,
       CAST(coalesce(sum(found), 0) AS BIGINT) AS hits,
       avg(coalesce(found, 0) / wanted) AS recall,
       avg(coalesce(best, 0)) FILTER (wanted > 0) AS reciprocal_rank
FROM (VALUES ('genre'), ('popular'), ('also_opened')) methods (method)
LEFT JOIN judged ON true
LEFT JOIN outcomes USING (method, visitor_id)
GROUP BY method
