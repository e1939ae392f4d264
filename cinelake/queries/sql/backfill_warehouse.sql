WITH due AS (
    SELECT load_date FROM lake_files
    EXCEPT SELECT execution_date FROM etl_log WHERE status = 'SUCCESS'
), accepted AS {{accepted_movies due}},
set_aside AS (
    SELECT load_date, count(DISTINCT upload_id) AS files FROM {{check_constraints}} GROUP BY ALL
)
SELECT load_date AS execution_date, 'SUCCESS' AS status,
       count(id) FILTER (id NOT IN (SELECT movie_id FROM movie_info)) AS num_records_processed,
       count(id) FILTER (id NOT IN (SELECT movie_id FROM director_info)) AS director_rows,
       CAST(coalesce(sum(len(string_split(genre, ',')))
                     FILTER (id NOT IN (SELECT movie_id FROM movie_genres)), 0) AS BIGINT) AS genre_rows,
       coalesce(max(files), 0) AS files_set_aside
FROM due LEFT JOIN accepted USING (load_date) LEFT JOIN set_aside USING (load_date)
GROUP BY load_date
