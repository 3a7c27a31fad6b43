, pairs AS (
    SELECT 'temperature_events' AS table_name, station_id AS key_value FROM weather_rows
    WHERE feed = 'temperature' AND station_id IS NOT NULL
      AND station_id NOT IN (SELECT station_id FROM station_dimension WHERE station_id IS NOT NULL)
    UNION ALL
    SELECT 'rainfall_events', station_id FROM weather_rows
    WHERE feed = 'rainfall' AND station_id IS NOT NULL
      AND station_id NOT IN (SELECT station_id FROM station_dimension WHERE station_id IS NOT NULL)
    UNION ALL
    SELECT 'carpark_availability', carpark_id FROM history
    WHERE carpark_id IS NOT NULL
      AND carpark_id NOT IN (SELECT carpark_id FROM refresh_dimension WHERE carpark_id IS NOT NULL)
)
SELECT table_name, key_value, count(*) AS rows FROM pairs GROUP BY 1, 2
