, nulls AS (
    SELECT 'staging_carpark_availability' AS table_name, c.column_name, c.null_rows FROM (
        SELECT 'date_time' AS column_name, count(*) FILTER (WHERE date_time IS NULL) AS null_rows FROM history
        UNION ALL SELECT 'carpark_id', count(*) FILTER (WHERE carpark_id IS NULL) FROM history
        UNION ALL SELECT 'lot_type', count(*) FILTER (WHERE lot_type IS NULL) FROM history
        UNION ALL SELECT 'lots_available', count(*) FILTER (WHERE lots_available IS NULL) FROM history
        UNION ALL SELECT 'total_lots', count(*) FILTER (WHERE total_lots IS NULL) FROM history) c
    UNION ALL
    SELECT 'staging_' || f.feed, c.column_name, c.null_rows
    FROM (VALUES ('temperature'), ('rainfall')) f(feed),
    LATERAL (
        SELECT 'date_time' AS column_name, count(*) FILTER (WHERE date_time IS NULL) AS null_rows FROM weather_rows w WHERE w.feed = f.feed
        UNION ALL SELECT 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM weather_rows w WHERE w.feed = f.feed
        UNION ALL SELECT f.feed, count(*) FILTER (WHERE value IS NULL) FROM weather_rows w WHERE w.feed = f.feed) c
)
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows,
       column_name = 'date_time' AS required,
       column_name <> 'date_time' OR null_rows = 0 AS passed
FROM nulls
