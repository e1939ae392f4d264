SELECT genre, count(*) AS movies, sum(cost) AS total_budget, sum(takings) AS total_revenue,
       count(*) FILTER (takings > cost) AS profitable, median(takings / cost) AS median_multiple
FROM (
    SELECT unnest({{genre_labels genre}}) AS genre, {{dollars budget}} AS cost,
           {{dollars revenue}} AS takings
    FROM {{latest_crawl_rows}}
)
WHERE cost > 0 AND takings > 0
GROUP BY genre
