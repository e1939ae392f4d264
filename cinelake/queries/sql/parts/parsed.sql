SELECT * EXCLUDE (runtime, budget, revenue) REPLACE (
           regexp_replace({{present name}}, '\([0-9]{4}\)$', '') AS name,
           TRY_CAST(regexp_extract(release_year, '[0-9]{4}') AS INTEGER) AS release_year,
           translate({{present genre}}, '[]''', '') AS genre,
           {{number score}} AS score,
           {{present director}} AS director,
           {{present status}} AS status,
           {{present language}} AS language,
           {{present image}} AS image,
           {{present overview}} AS overview),
       {{hours runtime}} AS runtime_h,
       {{dollars budget}} AS budget_usd,
       {{dollars revenue}} AS revenue_usd
FROM @
