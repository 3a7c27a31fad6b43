, measures AS (
    SELECT 'lots_available' AS measure, CAST(lots_available AS DOUBLE) AS value FROM history
    UNION ALL SELECT 'total_lots', CAST(total_lots AS DOUBLE) FROM history
    UNION ALL SELECT feed, value FROM weather_rows WHERE feed IN ('temperature', 'rainfall')
    UNION ALL SELECT m, NULL FROM (VALUES ('lots_available'), ('total_lots'), ('temperature'), ('rainfall')) v(m)
)
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM measures GROUP BY measure
