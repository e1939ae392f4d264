WITH stories AS (
    SELECT * FROM movie_info WHERE overview <> 'N/A' QUALIFY count(*) OVER (PARTITION BY overview) <= 10
), weights AS (
    SELECT *, ln((SELECT count(*) FROM stories) / count(*) OVER (PARTITION BY word)) AS weight
    FROM (SELECT DISTINCT movie_id, unnest(regexp_extract_all(lower(overview), '\pL+')) AS word
          FROM stories)
), units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS unit
    FROM weights WHERE weight > 0
)
SELECT a.movie_id, b.movie_id AS other_id, sum(a.unit * b.unit) AS similarity
FROM units a JOIN units b ON a.word = b.word AND a.movie_id < b.movie_id
GROUP BY ALL
HAVING similarity >= 0.6
