SELECT movie_id, release_year, score,
       CASE WHEN score <= 0 THEN 'unrated' WHEN score < 50 THEN 'low' WHEN score < 70 THEN 'medium'
            WHEN score < 85 THEN 'high' ELSE 'top' END AS score_class,
       CASE WHEN score > 0
            THEN cume_dist() OVER (PARTITION BY release_year, score > 0 ORDER BY score)
       END AS year_percentile
FROM movie_info
