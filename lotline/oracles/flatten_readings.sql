SELECT feed, region, batch_ts, date_time, station_id, value FROM weather_rows
