WITH movies AS (
    SELECT movie_id, release_year, language, score, runtime_minutes, list(genre) AS genres
    FROM {{join_catalog}} GROUP BY ALL
), answers AS (
    SELECT request_id, count(*) AS matches,
           min_by(movie_id, (coalesce(-m.release_year, -1e10), movie_id), 5) AS top
    FROM {{set_criteria}} r JOIN movies m
      ON m.score >= coalesce(r.score, m.score)
     AND m.runtime_minutes <= coalesce(r.runtime_minutes, m.runtime_minutes)
     AND (r.release_year IS NULL OR m.release_year = r.release_year)
     AND (r.language IS NULL OR m.language = r.language)
     AND (r.genre IS NULL OR list_contains(m.genres, r.genre))
    GROUP BY request_id
)
SELECT request_id, coalesce(matches, 0) AS matches, coalesce(array_to_string(top, ','), '') AS top_ids
FROM {{set_criteria}} LEFT JOIN answers USING (request_id)
