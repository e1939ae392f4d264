WITH documents AS (
    SELECT *, CASE WHEN regexp_full_match(id, '[0-9]{1,18}') THEN CAST(id AS BIGINT) END AS movie_id
    FROM {{scan_json_lake}}
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY load_date, movie_id ORDER BY time_craw DESC NULLS LAST, upload_id DESC) AS age
    FROM {{parsed documents}}
), tested AS (
    SELECT upload_id,
           unnest([
               CASE WHEN corrupt THEN 'corrupt' WHEN movie_id IS NULL THEN 'bad_id'
                    WHEN age > 1 THEN 'repeated_id' END,
               CASE WHEN length(name) > 255 THEN 'long_name' END,
               CASE WHEN length(status) > 50 THEN 'long_status' END,
               CASE WHEN length(language) > 50 THEN 'long_language' END,
               CASE WHEN length(director) > 100 THEN 'long_director' END,
               CASE WHEN list_max(list_transform(
                   string_split(genre, ','), lambda g: length(trim(g, ' ')))) > 100
                    THEN 'long_genre' END
           ]) AS rule,
           load_date, movie_id
    FROM ranked
)
SELECT * FROM tested WHERE rule IS NOT NULL
