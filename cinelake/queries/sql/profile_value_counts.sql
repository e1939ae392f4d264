SELECT column_name, label, count(*) AS occurrences
FROM (
    SELECT 'genre' AS column_name,
           unnest(string_split(translate({{present genre}}, '[]''', ''), ', ')) AS label
    FROM notebook_movies
    UNION ALL SELECT 'status', {{present status}} FROM notebook_movies
    UNION ALL SELECT 'language', unnest(string_split({{present language}}, '; ')) FROM notebook_movies
)
WHERE label IS NOT NULL
GROUP BY ALL
