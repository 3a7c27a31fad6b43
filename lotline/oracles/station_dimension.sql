SELECT station_id, station_location, station_latitude, station_longitude FROM station_dimension
