, arrivals AS (
    SELECT 'availability_lines' AS source, file_name AS item, landed_at AS arrived_at,
           strptime(regexp_extract(file_name, '_([0-9]{8}T[0-9]{6})\.csv$', 1), '%Y%m%dT%H%M%S') AS batch_ts
    FROM (SELECT DISTINCT file_name, landed_at FROM availability_lines)
    UNION ALL
    SELECT table_name, CAST(response_id AS VARCHAR), fetched_at, batch_ts FROM attempts
)
SELECT source, item, arrived_at, batch_ts,
       CAST(date_diff('second', batch_ts, arrived_at) AS BIGINT) AS lateness_seconds
FROM arrivals WHERE arrived_at > batch_ts + INTERVAL 600 SECOND
