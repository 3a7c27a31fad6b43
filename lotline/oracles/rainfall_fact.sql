SELECT date_time, station_id, value AS rainfall FROM weather_rows WHERE feed = 'rainfall'
