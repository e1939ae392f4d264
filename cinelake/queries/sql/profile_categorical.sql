SELECT column_name, count(label) AS num_diff_vals,
       coalesce(string_agg(label || '=' || occurrences, '|' ORDER BY label), '') AS distribution
FROM (VALUES ('genre'), ('status'), ('language')) names (column_name)
LEFT JOIN {{profile_value_counts}} USING (column_name)
GROUP BY column_name
