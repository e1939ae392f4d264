SELECT DISTINCT request_id, visitor_id, requested_at, nullif(genre, '') AS genre,
       nullif(release_year, 0) AS release_year, nullif(language, '') AS language,
       nullif(score, 0) AS score, nullif(runtime_minutes, 0) AS runtime_minutes
FROM search_requests
