, refresh AS (
    SELECT max(batch_ts) AS ts FROM humidity_stations
    WHERE day(batch_ts) = 25 AND hour(batch_ts) = 3 AND minute(batch_ts) = 0 AND second(batch_ts) = 0
),
counts AS (
    SELECT (SELECT count(station_id) FROM humidity_stations WHERE batch_ts = (SELECT ts FROM refresh)) AS expected,
           (SELECT count(station_id) FROM station_dimension) AS actual
)
SELECT 'reconcile_station_dimension' AS "check", 'weather_stations' AS table_name,
       (SELECT ts FROM refresh) AS batch_ts, expected, actual, expected = actual AS passed
FROM counts
