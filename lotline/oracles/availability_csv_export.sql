SELECT region, batch_ts, date_time, nullif(carpark_id, '') AS carpark_id,
       nullif(lot_type, '') AS lot_type, lots_available, total_lots
FROM history
