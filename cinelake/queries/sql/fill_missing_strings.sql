SELECT * REPLACE (
    coalesce(name, 'N/A') AS name, coalesce(genre, 'N/A') AS genre,
    coalesce(director, 'N/A') AS director, coalesce(status, 'N/A') AS status,
    coalesce(language, 'N/A') AS language, coalesce(image, 'N/A') AS image,
    coalesce(overview, 'N/A') AS overview)
FROM {{nullify_sentinels}}
