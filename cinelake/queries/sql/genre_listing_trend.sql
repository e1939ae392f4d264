WITH snapshots AS {{daily_snapshots}},
counts AS (
    SELECT crawl_date, genre, count(*) AS movies
    FROM (SELECT crawl_date, unnest({{genre_labels genre}}) AS genre FROM snapshots)
    GROUP BY ALL
)
SELECT *, movies / (SELECT count(*) FROM snapshots s WHERE s.crawl_date = c.crawl_date) AS share,
       (SELECT sum(movies) FROM counts w
        WHERE w.genre = c.genre AND c.crawl_date - w.crawl_date BETWEEN 0 AND 6)
       / (SELECT count(*) FROM snapshots s WHERE c.crawl_date - s.crawl_date BETWEEN 0 AND 6)
           AS share_7d,
       CAST(rank() OVER (PARTITION BY crawl_date ORDER BY movies DESC) AS INTEGER) AS genre_rank
FROM counts c
