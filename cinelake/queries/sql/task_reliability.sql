SELECT CAST(first_ts AS DATE) AS run_date, task_id, count(*) AS executions,
       count(*) FILTER (state = 'success') AS succeeded, count(*) FILTER (state = 'failed') AS failed,
       count(*) FILTER (state NOT IN ('success', 'failed')) AS unfinished,
       count(*) FILTER (state = 'success' AND ever_failed) AS recovered,
       quantile_cont(epoch(last_ts - first_start), 0.5) FILTER (state = 'success') AS median_s,
       quantile_cont(epoch(last_ts - first_start), 0.95) FILTER (state = 'success') AS p95_s
FROM {{task_executions}}
GROUP BY ALL
