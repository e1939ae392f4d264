SELECT id, {{latest_present name}} AS name, {{latest_present release_year}} AS release_year,
       {{latest_present genre}} AS genre, {{latest_present runtime}} AS runtime,
       {{latest_present score}} AS score, {{latest_present director}} AS director,
       {{latest_present status}} AS status, {{latest_present language}} AS language,
       {{latest_present budget}} AS budget, {{latest_present revenue}} AS revenue,
       {{latest_present image}} AS image, {{latest_present overview}} AS overview,
       min(time_craw) AS first_seen, max(time_craw) AS last_seen, count(*) AS sightings
FROM (SELECT DISTINCT * FROM crawl_rows)
GROUP BY id
