, last_copy AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, batch_ts
                                                ORDER BY landed_at DESC, file_name DESC) AS rn
                   FROM accepted_all) WHERE rn = 1
)
SELECT c.region, c.batch_ts, c.date_time, c.carpark_id, c.lots_available
FROM csv_rows_all c JOIN last_copy l ON l.file_name = c.file_name AND l.landed_at = c.landed_at
