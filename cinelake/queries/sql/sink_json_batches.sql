SELECT crawl_date AS load_date, batch, count(*) AS documents, min(record_no) AS first_record,
       min(page) AS first_page, max(page) AS last_page
FROM {{assign_batches}}
GROUP BY ALL
