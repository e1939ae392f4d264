CASE WHEN regexp_full_match(translate(@, '$,', ''), ' *[0-9]+(\.[0-9]+)? *')
     THEN CAST(translate(@, '$,', '') AS DOUBLE) END
