, weather_pages AS (SELECT DISTINCT page FROM weather_responses),
avail_pages AS (SELECT DISTINCT page FROM availability_responses),
expected AS (
    SELECT f.feed, p.page AS region, t.batch_ts
    FROM (VALUES ('temperature'), ('rainfall'), ('humidity'), ('wind_direction'), ('wind_speed')) f(feed),
         weather_pages p, span_ticks t
    UNION ALL
    SELECT 'carpark_availability', p.page, t.batch_ts FROM avail_pages p, span_ticks t
),
usable AS (
    SELECT feed, page AS region, batch_ts FROM selected
    WHERE table_name = 'weather_responses' AND outcome = 'ok'
    UNION ALL
    SELECT 'carpark_availability', region, batch_ts FROM json_snapshots
    UNION ALL
    SELECT 'carpark_availability', region, batch_ts FROM accepted
)
SELECT e.feed, e.region, e.batch_ts FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.feed = e.feed AND u.region = e.region
                  AND u.batch_ts = e.batch_ts)
