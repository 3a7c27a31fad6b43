SELECT 'weather_responses' AS table_name, count(*) AS rows FROM weather_responses
UNION ALL SELECT 'availability_responses', count(*) FROM availability_responses
UNION ALL SELECT 'availability_lines', count(*) FROM availability_lines
UNION ALL SELECT 'carpark_info_responses', count(*) FROM carpark_info_responses
UNION ALL SELECT 'feed_catalog', count(*) FROM feed_catalog
