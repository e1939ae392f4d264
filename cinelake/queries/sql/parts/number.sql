CASE WHEN regexp_full_match(@, ' *[0-9]+(\.[0-9]+)? *') THEN CAST(@ AS DOUBLE) END
