SELECT 'carpark' AS entity, CAST(batch_ts AS DATE) AS load_date, count(DISTINCT carpark_id) AS distinct_keys
FROM history GROUP BY 2
UNION ALL
SELECT 'station', CAST(batch_ts AS DATE), count(DISTINCT station_id)
FROM weather_rows WHERE feed IN ('temperature', 'rainfall') GROUP BY 2
