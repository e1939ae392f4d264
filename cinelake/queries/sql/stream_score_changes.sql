SELECT *, lag(score) OVER movie AS previous_score, lag(time_craw) OVER movie AS previous_time
FROM (SELECT DISTINCT crawl_date, page, page_index, id, time_craw, {{number score}} AS score
      FROM crawl_rows)
WHERE score IS NOT NULL
WINDOW movie AS (PARTITION BY id ORDER BY time_craw, crawl_date, page, page_index)
QUALIFY round(abs(score - previous_score), 12) >= 5
