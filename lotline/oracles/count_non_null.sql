SELECT 'weather_responses' AS table_name, 'response_id' AS column_name, count(response_id) AS non_null FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'feed' AS column_name, count(feed) AS non_null FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'batch_ts' AS column_name, count(batch_ts) AS non_null FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'page' AS column_name, count(page) AS non_null FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'fetched_at' AS column_name, count(fetched_at) AS non_null FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'status' AS column_name, count(status) AS non_null FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'body' AS column_name, count(body) AS non_null FROM weather_responses
UNION ALL SELECT 'availability_responses' AS table_name, 'response_id' AS column_name, count(response_id) AS non_null FROM availability_responses
UNION ALL SELECT 'availability_responses' AS table_name, 'batch_ts' AS column_name, count(batch_ts) AS non_null FROM availability_responses
UNION ALL SELECT 'availability_responses' AS table_name, 'page' AS column_name, count(page) AS non_null FROM availability_responses
UNION ALL SELECT 'availability_responses' AS table_name, 'fetched_at' AS column_name, count(fetched_at) AS non_null FROM availability_responses
UNION ALL SELECT 'availability_responses' AS table_name, 'status' AS column_name, count(status) AS non_null FROM availability_responses
UNION ALL SELECT 'availability_responses' AS table_name, 'body' AS column_name, count(body) AS non_null FROM availability_responses
UNION ALL SELECT 'availability_lines' AS table_name, 'line_id' AS column_name, count(line_id) AS non_null FROM availability_lines
UNION ALL SELECT 'availability_lines' AS table_name, 'file_name' AS column_name, count(file_name) AS non_null FROM availability_lines
UNION ALL SELECT 'availability_lines' AS table_name, 'landed_at' AS column_name, count(landed_at) AS non_null FROM availability_lines
UNION ALL SELECT 'availability_lines' AS table_name, 'line_no' AS column_name, count(line_no) AS non_null FROM availability_lines
UNION ALL SELECT 'availability_lines' AS table_name, 'line' AS column_name, count(line) AS non_null FROM availability_lines
UNION ALL SELECT 'carpark_info_responses' AS table_name, 'response_id' AS column_name, count(response_id) AS non_null FROM carpark_info_responses
UNION ALL SELECT 'carpark_info_responses' AS table_name, 'batch_ts' AS column_name, count(batch_ts) AS non_null FROM carpark_info_responses
UNION ALL SELECT 'carpark_info_responses' AS table_name, 'page_offset' AS column_name, count(page_offset) AS non_null FROM carpark_info_responses
UNION ALL SELECT 'carpark_info_responses' AS table_name, 'fetched_at' AS column_name, count(fetched_at) AS non_null FROM carpark_info_responses
UNION ALL SELECT 'carpark_info_responses' AS table_name, 'status' AS column_name, count(status) AS non_null FROM carpark_info_responses
UNION ALL SELECT 'carpark_info_responses' AS table_name, 'body' AS column_name, count(body) AS non_null FROM carpark_info_responses
UNION ALL SELECT 'feed_catalog' AS table_name, 'feed' AS column_name, count(feed) AS non_null FROM feed_catalog
UNION ALL SELECT 'feed_catalog' AS table_name, 'endpoint' AS column_name, count(endpoint) AS non_null FROM feed_catalog
UNION ALL SELECT 'feed_catalog' AS table_name, 'staging_table' AS column_name, count(staging_table) AS non_null FROM feed_catalog
UNION ALL SELECT 'feed_catalog' AS table_name, 'target_table' AS column_name, count(target_table) AS non_null FROM feed_catalog
UNION ALL SELECT 'feed_catalog' AS table_name, 'measure' AS column_name, count(measure) AS non_null FROM feed_catalog
UNION ALL SELECT 'feed_catalog' AS table_name, 'unit' AS column_name, count(unit) AS non_null FROM feed_catalog
