SELECT * REPLACE (
    nullif(name, '') AS name, nullif(status, '') AS status, nullif(language, '') AS language,
    nullif(image, '') AS image, nullif(overview, '') AS overview)
FROM movie_info
