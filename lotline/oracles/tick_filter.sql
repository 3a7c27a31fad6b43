SELECT date_time, carpark_id, lots_available FROM history
WHERE date_time = TIMESTAMP '2024-03-25 03:00:00'
