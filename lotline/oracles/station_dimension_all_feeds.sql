SELECT station_id, station_location, station_latitude, station_longitude
FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                   ORDER BY feed, region, station_location, station_latitude,
                                            station_longitude) AS rn
      FROM station_rows
      WHERE batch_ts = (SELECT max(batch_ts) FROM station_rows
                        WHERE day(batch_ts) = 25 AND hour(batch_ts) = 3
                          AND minute(batch_ts) = 0 AND second(batch_ts) = 0))
WHERE rn = 1
