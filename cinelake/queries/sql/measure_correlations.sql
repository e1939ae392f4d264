WITH names (measure) AS (VALUES ('runtime_h'), ('score'), ('budget_usd'), ('revenue_usd')),
cells AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS line, * FROM {{collected_measures}})
    ON COLUMNS(* EXCLUDE (line)) INTO NAME measure VALUE value
), paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (line)
)
SELECT measure_a, measure_b, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b
      FROM names a JOIN names b ON a.measure < b.measure)
LEFT JOIN paired USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
