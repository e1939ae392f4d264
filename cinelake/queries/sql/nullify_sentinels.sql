SELECT id, {{present name}} AS name, {{present release_year}} AS release_year,
       {{present genre}} AS genre, {{present runtime}} AS runtime, {{present score}} AS score,
       {{present director}} AS director, {{present status}} AS status,
       {{present language}} AS language, {{present budget}} AS budget,
       {{present revenue}} AS revenue, {{present image}} AS image, {{present overview}} AS overview,
       page, page_index, time_craw, crawl_date
FROM crawl_rows
