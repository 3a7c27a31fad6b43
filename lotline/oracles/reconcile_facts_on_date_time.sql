, staged AS (
    SELECT 'carpark_availability' AS table_name, batch_ts, count(*) AS n FROM history GROUP BY 2
    UNION ALL
    SELECT CASE feed WHEN 'temperature' THEN 'temperature_events' ELSE 'rainfall_events' END,
           batch_ts, count(*) FROM weather_rows WHERE feed IN ('temperature', 'rainfall') GROUP BY 1, 2
),
stamped AS (
    SELECT 'carpark_availability' AS table_name, date_time AS batch_ts, count(*) AS n FROM history GROUP BY 2
    UNION ALL
    SELECT CASE feed WHEN 'temperature' THEN 'temperature_events' ELSE 'rainfall_events' END,
           date_time, count(*) FROM weather_rows WHERE feed IN ('temperature', 'rainfall') GROUP BY 1, 2
),
grid AS (
    SELECT t.batch_ts, n.table_name FROM span_ticks t,
    (VALUES ('carpark_availability'), ('temperature_events'), ('rainfall_events')) n(table_name)
)
SELECT 'reconcile_facts_on_date_time' AS "check", g.table_name, g.batch_ts,
       CAST(coalesce(s.n, 0) AS BIGINT) AS expected, CAST(coalesce(d.n, 0) AS BIGINT) AS actual,
       coalesce(s.n, 0) = coalesce(d.n, 0) AS passed
FROM grid g LEFT JOIN staged s USING (table_name, batch_ts)
LEFT JOIN stamped d USING (table_name, batch_ts)
