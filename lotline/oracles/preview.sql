SELECT date_time, carpark_id, lots_available FROM history
ORDER BY date_time NULLS FIRST, carpark_id NULLS FIRST, lots_available NULLS FIRST
LIMIT 5
