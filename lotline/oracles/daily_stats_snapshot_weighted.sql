, time_per_row AS (SELECT date_time FROM history)
SELECT CAST(month(f.date_time) AS INTEGER) AS month, CAST(day(f.date_time) AS INTEGER) AS day,
       f.carpark_id, max(f.lots_available) AS max_lots_available,
       min(f.lots_available) AS min_lots_available,
       CAST(CASE WHEN count(f.lots_available) > 0
            THEN trunc(CAST(sum(f.lots_available) AS DOUBLE) / count(f.lots_available)) END AS BIGINT)
           AS average_lots_available
FROM history f LEFT JOIN time_per_row t ON f.date_time = t.date_time
GROUP BY 1, 2, 3
