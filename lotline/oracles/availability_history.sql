SELECT region, batch_ts, date_time, carpark_id, lot_type, lots_available, total_lots, source FROM history
