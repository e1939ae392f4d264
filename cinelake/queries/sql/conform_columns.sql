SELECT load_date, CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN CAST(id AS BIGINT) END AS id,
       name, release_year, genre, runtime, score, director, status, language, budget, revenue,
       image, overview
FROM {{scan_json_lake}}
