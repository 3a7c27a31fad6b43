SELECT landed_at, date_time, carpark_id, lots_available FROM csv_rows_all
