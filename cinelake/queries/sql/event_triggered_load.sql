WITH announced AS (SELECT CAST(event_time AS DATE) FROM {{consume_events}} WHERE route = 'new_data'),
accepted AS {{accepted_movies announced}}
SELECT * FROM {{added_movies}}
