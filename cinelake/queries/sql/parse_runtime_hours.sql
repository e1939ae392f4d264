SELECT crawl_date, page, page_index, runtime, {{hours runtime}} AS runtime_h,
       CASE WHEN regexp_full_match(runtime, '(?i)\s*([0-9]+\s*h)?\s*([0-9]+\s*m(in)?)?\s*')
             AND regexp_matches(runtime, '[0-9]')
            THEN round(CAST('0' || regexp_extract(runtime, '(?i)([0-9]+)\s*h', 1) AS DOUBLE)
                     + CAST('0' || regexp_extract(runtime, '(?i)([0-9]+)\s*m', 1) AS DOUBLE) / 60, 2)
       END AS lenient_runtime_h
FROM crawl_rows
