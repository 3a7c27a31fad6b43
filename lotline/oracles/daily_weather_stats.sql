SELECT feed, CAST(month(date_time) AS INTEGER) AS month, CAST(day(date_time) AS INTEGER) AS day,
       station_id, max(value) AS max_value, min(value) AS min_value, avg(value) AS average_value
FROM weather_rows WHERE feed IN ('temperature', 'rainfall')
GROUP BY 1, 2, 3, 4
