SELECT region, batch_ts, date_time, carpark_id, lot_type, lots_available, total_lots, file_name, line_no FROM csv_rows
