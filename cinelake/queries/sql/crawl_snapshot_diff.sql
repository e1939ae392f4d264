WITH days AS (SELECT * FROM {{crawl_days}} WHERE previous_date IS NOT NULL),
snapshots AS {{daily_snapshots}},
newer AS (SELECT * FROM snapshots JOIN days USING (crawl_date)),
older AS (
    SELECT s.* EXCLUDE (crawl_date), d.* FROM snapshots s JOIN days d ON s.crawl_date = d.previous_date
), compared AS (
    SELECT crawl_date, id, previous_date,
           CASE WHEN older.id IS NULL THEN 'entered' WHEN newer.id IS NULL THEN 'left'
                ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',',
               {{if_differs name}}, {{if_differs release_year}}, {{if_differs genre}},
               {{if_differs runtime}}, {{if_differs score}}, {{if_differs director}},
               {{if_differs status}}, {{if_differs language}}, {{if_differs budget}},
               {{if_differs revenue}}, {{if_differs image}}, {{if_differs overview}})
           END AS changed_fields
    FROM newer FULL JOIN older USING (crawl_date, id, previous_date)
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
