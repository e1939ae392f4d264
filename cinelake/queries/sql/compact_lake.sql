SELECT f.load_date, count(*) AS uploads,
       count(*) FILTER (f.file_name NOT LIKE '%.json') AS skipped,
       count(*) FILTER (f.file_name LIKE '%.json' AND d.upload_id IS NULL) AS replaced,
       count(*) FILTER (d.corrupt) AS corrupt,
       count(*) FILTER (NOT d.corrupt) AS documents,
       CAST(coalesce(sum(length(d.overview)), 0) AS BIGINT) AS overview_chars
FROM lake_files f LEFT JOIN {{scan_json_lake}} d ON f.upload_id = d.upload_id
GROUP BY f.load_date
