WITH entries AS (
    SELECT regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g') AS title_key, * EXCLUDE (name)
    FROM (
        SELECT name, release_year, movie_id AS stored_id, score AS points FROM movie_info
        UNION ALL
        SELECT name, CAST(released_year AS INTEGER), NULL, {{number score}}
        FROM notebook_movies WHERE regexp_full_match(released_year, '[0-9]{4}'))
)
SELECT title_key, release_year,
       CASE count(stored_id) WHEN 0 THEN 'notebook' WHEN count(*) THEN 'warehouse' ELSE 'both' END
           AS origin,
       min(stored_id) AS movie_id, count(stored_id) AS stored_movies,
       count(*) - count(stored_id) AS collected_rows,
       first(points ORDER BY stored_id NULLS LAST, points DESC NULLS LAST) AS score
FROM entries
WHERE title_key NOT IN ('', '-', '[]', 'n/a', 'nan') AND release_year IS NOT NULL
GROUP BY title_key, release_year
