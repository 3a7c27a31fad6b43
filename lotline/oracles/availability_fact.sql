SELECT date_time, carpark_id, lots_available FROM history
