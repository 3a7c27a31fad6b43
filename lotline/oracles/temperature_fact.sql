SELECT date_time, station_id, value AS temperature FROM weather_rows WHERE feed = 'temperature'
