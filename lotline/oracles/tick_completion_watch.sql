, asked AS (
    SELECT page AS region, batch_ts, feed, fetched_at AS arrived_at,
           outcome = 'ok' OR (outcome = 'empty' AND feed = 'carpark_availability') AS usable
    FROM labelled WHERE feed IN ('temperature', 'rainfall', 'carpark_availability')
    UNION ALL
    SELECT CAST(regexp_extract(file_name, '^zone([0-9]{2})/carpark_([0-9]{8}T[0-9]{6})\.csv$', 1) AS INTEGER),
           strptime(regexp_extract(file_name, '^zone([0-9]{2})/carpark_([0-9]{8}T[0-9]{6})\.csv$', 2), '%Y%m%dT%H%M%S'),
           'carpark_availability', landed_at,
           NOT EXISTS (SELECT 1 FROM checked k WHERE k.file_name = c.file_name AND k.landed_at = c.landed_at AND k.bad)
    FROM copies c WHERE regexp_full_match(file_name, 'zone[0-9]{2}/carpark_[0-9]{8}T[0-9]{6}\.csv')
),
arrivals AS (
    SELECT region, batch_ts, feed, min(arrived_at) AS arrived_at
    FROM asked WHERE usable AND arrived_at <= batch_ts + INTERVAL 75 MINUTES GROUP BY ALL
),
ticks AS (
    SELECT region, unnest(generate_series(min(batch_ts), max(batch_ts), INTERVAL 10 MINUTES)) AS batch_ts
    FROM asked GROUP BY region
)
SELECT region, batch_ts, CAST(count(arrived_at) AS INTEGER) AS arrived,
       CASE WHEN count(arrived_at) = 3 THEN max(arrived_at) END AS completed_at
FROM ticks LEFT JOIN arrivals USING (region, batch_ts)
GROUP BY region, batch_ts
