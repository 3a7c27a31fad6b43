SELECT r.batch_ts, r.carpark_id, r.carpark_location, r.carpark_latitude, r.carpark_longitude,
       h.total_lots
FROM records r LEFT JOIN history h ON h.batch_ts = r.batch_ts AND h.carpark_id = r.carpark_id
