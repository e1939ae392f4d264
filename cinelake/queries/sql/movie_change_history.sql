WITH seen AS (
    SELECT id, crawl_date, {{number score}} AS score, {{present status}} AS status,
           {{dollars revenue}} AS revenue_usd
    FROM {{daily_snapshots}}
), starts AS (
    SELECT *, row_number() OVER movie AS seen_no, count(*) OVER (PARTITION BY id) AS seen_total
    FROM seen
    WINDOW movie AS (PARTITION BY id ORDER BY crawl_date)
    QUALIFY seen_no = 1 OR score IS DISTINCT FROM lag(score) OVER movie
         OR status IS DISTINCT FROM lag(status) OVER movie
         OR revenue_usd IS DISTINCT FROM lag(revenue_usd) OVER movie
)
SELECT id, CAST(row_number() OVER versions AS INTEGER) AS version_no, crawl_date AS valid_from,
       lead(crawl_date) OVER versions AS valid_to, score, status, revenue_usd,
       coalesce(lead(seen_no) OVER versions, seen_total + 1) - seen_no AS observations
FROM starts
WINDOW versions AS (PARTITION BY id ORDER BY crawl_date)
