SELECT * FROM {{join_catalog}} WHERE genre = 'Drama' AND score >= 70 AND runtime_minutes <= 2
