SELECT CAST(month(date_time) AS INTEGER) AS month, CAST(day(date_time) AS INTEGER) AS day,
       carpark_id, max(lots_available) AS max_lots_available,
       min(lots_available) AS min_lots_available,
       avg(lots_available) AS average_lots_available
FROM history
GROUP BY 1, 2, 3
