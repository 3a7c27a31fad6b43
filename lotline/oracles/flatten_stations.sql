SELECT region, batch_ts, station_id, station_location, station_latitude, station_longitude
FROM humidity_stations
