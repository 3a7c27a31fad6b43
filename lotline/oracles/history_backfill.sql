SELECT 'carpark_availability' AS table_name, CAST(batch_ts AS DATE) AS load_date, count(*) AS rows
FROM history GROUP BY 2
UNION ALL
SELECT CASE feed WHEN 'temperature' THEN 'temperature_events' ELSE 'rainfall_events' END,
       CAST(batch_ts AS DATE), count(*)
FROM weather_rows WHERE feed IN ('temperature', 'rainfall') GROUP BY 1, 2
UNION ALL
SELECT 'time', CAST(date_time AS DATE), count(*) FROM (SELECT DISTINCT date_time FROM history) GROUP BY 2
