, one_record AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_ts, carpark_id
                                     ORDER BY page_offset DESC, record_id DESC) AS rn
        FROM records) WHERE rn = 1
),
capacity AS (
    SELECT batch_ts, carpark_id, sum(total_lots) AS total_lots FROM history GROUP BY 1, 2
)
SELECT r.batch_ts, r.carpark_id, r.carpark_location, r.carpark_latitude, r.carpark_longitude,
       CAST(c.total_lots AS INTEGER) AS total_lots
FROM one_record r LEFT JOIN capacity c ON c.batch_ts = r.batch_ts AND c.carpark_id = r.carpark_id
