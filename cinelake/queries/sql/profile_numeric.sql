SELECT measure, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (VALUES ('runtime_h'), ('score'), ('budget_usd'), ('revenue_usd')) names (measure)
LEFT JOIN (UNPIVOT {{collected_measures}} ON COLUMNS(*) INTO NAME measure VALUE value) USING (measure)
GROUP BY measure
