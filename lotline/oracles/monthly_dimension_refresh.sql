SELECT carpark_id, carpark_location, carpark_latitude, carpark_longitude, total_lots
FROM refresh_dimension
