, listed AS (
    SELECT station_id, station_latitude, station_longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                       ORDER BY feed, region, station_location, station_latitude,
                                                station_longitude) AS rn
          FROM station_rows
          WHERE batch_ts = (SELECT max(batch_ts) FROM station_rows
                            WHERE day(batch_ts) = 25 AND hour(batch_ts) = 3 AND minute(batch_ts) = 0 AND second(batch_ts) = 0))
    WHERE rn = 1
),
nearest AS (
    SELECT carpark_id, station_id
    FROM refresh_dimension, listed
    WHERE carpark_longitude <> 0 AND carpark_latitude <> 0 AND station_latitude IS NOT NULL AND station_longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY carpark_id ORDER BY sqrt(
        (28001.642 + 111288 * (station_longitude - 103.8333333) - carpark_longitude) ** 2
        + (38744.572 + 110575 * (station_latitude - 1.3666667) - carpark_latitude) ** 2), station_id) = 1
),
rain AS (
    SELECT station_id, date_trunc('hour', date_time) AS h, avg(value) AS rainfall
    FROM weather_rows WHERE feed = 'rainfall' GROUP BY ALL
),
free AS (
    SELECT trim(carpark_id) AS carpark_id, date_trunc('hour', date_time) AS h,
           sum(lots_available) / count(DISTINCT date_time) AS free_lots
    FROM history WHERE lots_available >= 0 GROUP BY ALL
),
hours AS (
    SELECT carpark_id, hour(h) AS hour_of_day, isodow(h) >= 6 AS weekend, free_lots, rainfall
    FROM free JOIN nearest USING (carpark_id) JOIN rain USING (station_id, h) WHERE rainfall IS NOT NULL
),
dry AS (
    SELECT carpark_id, hour_of_day, weekend, avg(free_lots) AS dry_free FROM hours WHERE NOT rainfall > 0 GROUP BY ALL
),
alike AS (
    SELECT carpark_id, count(*) AS n, sum(free_lots) AS wet_free, any_value(dry_free) AS dry_free
    FROM hours JOIN dry USING (carpark_id, hour_of_day, weekend) WHERE rainfall > 0 GROUP BY carpark_id, hour_of_day, weekend
),
wet AS (
    SELECT carpark_id, CAST(sum(n) AS BIGINT) AS n, sum(wet_free) / sum(n) AS wet_free, sum(n * dry_free) / sum(n) AS dry_free
    FROM alike GROUP BY carpark_id
),
reporting AS (
    SELECT DISTINCT trim(h.carpark_id) AS carpark_id FROM history h JOIN refresh_dimension d ON trim(h.carpark_id) = d.carpark_id
)
SELECT carpark_id, coalesce(n, 0) AS wet_hours, wet_free AS wet_free_lots, wet.dry_free AS dry_free_lots
FROM reporting LEFT JOIN wet USING (carpark_id)
