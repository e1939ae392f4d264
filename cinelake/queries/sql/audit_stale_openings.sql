WITH opened AS (
    SELECT DISTINCT request_id, movie_id, requested_at,
           movie_info.score AS stored_score, status AS stored_status
    FROM search_requests JOIN movie_info ON movie_id = opened_movie_id
), sightings AS (
    SELECT id, time_craw AS seen_at, {{number score}} AS seen_score, {{present status}} AS seen_status
    FROM crawl_rows
    QUALIFY row_number() OVER (
        PARTITION BY id, time_craw ORDER BY crawl_date DESC, page DESC, page_index DESC) = 1
)
SELECT request_id, movie_id, requested_at, seen_at, seen_score, seen_status, stored_score,
       stored_status,
       CASE WHEN seen_at IS NULL THEN 'unseen'
            WHEN seen_score <> stored_score OR seen_status <> stored_status THEN 'stale'
            ELSE 'current' END AS state
FROM opened ASOF LEFT JOIN sightings ON id = movie_id AND seen_at <= requested_at
