, carpark_rows AS (
    SELECT r.carpark_id
    FROM records r LEFT JOIN history h ON h.batch_ts = r.batch_ts AND h.carpark_id = r.carpark_id
    WHERE r.batch_ts = (SELECT refresh_ts FROM catalog_refresh)
),
keyed AS (
    SELECT 'carpark' AS table_name, carpark_id AS key_value FROM carpark_rows
    UNION ALL SELECT 'weather_stations', station_id FROM station_dimension
    UNION ALL SELECT 'time', strftime(date_time, '%Y-%m-%d %H:%M:%S') FROM history
)
SELECT table_name, key_value, count(*) AS rows FROM keyed
GROUP BY 1, 2 HAVING key_value IS NULL OR count(*) > 1
