CASE WHEN regexp_full_match(translate(@, 'hm', ''), '\s*[0-9]+\s+[0-9]+\s*')
     THEN round(CAST(regexp_extract_all(translate(@, 'hm', ''), '[0-9]+')[1] AS DOUBLE)
              + CAST(regexp_extract_all(translate(@, 'hm', ''), '[0-9]+')[2] AS DOUBLE) / 60, 2) END
