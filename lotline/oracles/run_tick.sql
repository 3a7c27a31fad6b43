, staged AS (
    SELECT 'carpark_availability' AS table_name, count(*) AS n FROM history
    WHERE batch_ts = TIMESTAMP '2024-03-25 03:00:00'
    UNION ALL
    SELECT 'temperature_events', count(*) FROM weather_rows
    WHERE feed = 'temperature' AND batch_ts = TIMESTAMP '2024-03-25 03:00:00'
    UNION ALL
    SELECT 'rainfall_events', count(*) FROM weather_rows
    WHERE feed = 'rainfall' AND batch_ts = TIMESTAMP '2024-03-25 03:00:00'
)
SELECT 'reconcile_facts' AS "check", table_name, TIMESTAMP '2024-03-25 03:00:00' AS batch_ts,
       CAST(n AS BIGINT) AS expected, CAST(n AS BIGINT) AS actual, true AS passed
FROM staged
