SELECT upload_id, load_date, batch, file_name, doc IS NULL AS corrupt,
       doc ->> 'id' AS id, doc ->> 'name' AS name, doc ->> 'release_year' AS release_year,
       doc ->> 'genre' AS genre, doc ->> 'runtime' AS runtime, doc ->> 'score' AS score,
       doc ->> 'director' AS director, doc ->> 'status' AS status, doc ->> 'language' AS language,
       doc ->> 'budget' AS budget, doc ->> 'revenue' AS revenue, doc ->> 'image' AS image,
       doc ->> 'overview' AS overview,
       CASE WHEN json_type(doc, '$.metadata.page') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.metadata.page' AS INTEGER) END AS page,
       CASE WHEN json_type(doc, '$.metadata.index') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.metadata.index' AS INTEGER) END AS page_index,
       CASE WHEN json_type(doc, '$.metadata.time_craw') = 'VARCHAR'
            THEN doc ->> '$.metadata.time_craw' END AS time_craw
FROM (SELECT *, {{json_object body}} AS doc FROM {{current_files}} WHERE file_name LIKE '%.json')
