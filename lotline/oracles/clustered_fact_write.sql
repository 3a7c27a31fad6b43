SELECT CAST(batch_ts AS DATE) AS load_date, date_time, carpark_id, lots_available FROM history
