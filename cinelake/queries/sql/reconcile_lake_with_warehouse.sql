WITH files AS (
    SELECT load_date, id, id IS NOT NULL AND movie_id IS NULL AS absent,
           load_date = min(load_date) OVER (PARTITION BY id) AS is_first, movie_id
    FROM {{conform_columns}} LEFT JOIN movie_info ON id = movie_id
)
SELECT load_date, count(*) AS files, count(*) - count(id) AS unusable, count(DISTINCT id) AS movies,
       count(DISTINCT movie_id) AS stored, count(DISTINCT id) FILTER (absent) AS waiting,
       count(DISTINCT id) FILTER (absent AND is_first) AS first_waiting
FROM files
GROUP BY load_date
