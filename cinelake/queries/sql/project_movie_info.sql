WITH cleaned AS {{clean_movies}} SELECT * FROM {{parent_rows cleaned}}
