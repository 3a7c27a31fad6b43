SELECT batch_ts, page_offset, record_id, carpark_id, carpark_location, carpark_latitude,
       carpark_longitude
FROM records
