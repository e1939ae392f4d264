SELECT * REPLACE (CAST(round_even(runtime_minutes, 0) AS BIGINT) AS runtime_minutes,
                  replace(image, 'http://', 'https://') AS image)
FROM @
