SELECT genre, release_year, language, score, runtime_minutes, count(*) AS requests,
       count(DISTINCT visitor_id) AS visitors, max(requested_at) AS last_requested
FROM {{set_criteria}} JOIN {{answer_search_requests}} USING (request_id)
WHERE matches = 0
GROUP BY ALL
