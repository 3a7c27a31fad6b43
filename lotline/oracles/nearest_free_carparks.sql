, counts AS (
    SELECT region, trim(carpark_id) AS id, upper(lot_type) AS kind, batch_ts, sum(lots_available) AS lots
    FROM history WHERE lots_available >= 0 GROUP BY ALL
),
latest AS (
    SELECT * FROM counts WHERE kind = 'C'
    QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY region, id)
),
places AS (
    SELECT carpark_id, carpark_longitude AS x, carpark_latitude AS y
    FROM refresh_dimension WHERE carpark_id IS NOT NULL AND carpark_longitude <> 0 AND carpark_latitude <> 0
),
free AS (
    SELECT carpark_id AS nearby_id, x, y, CAST(sum(lots) AS BIGINT) AS lots_available, min(batch_ts) AS as_of
    FROM places JOIN latest ON id = trim(carpark_id)
    GROUP BY ALL HAVING sum(lots) > 0
),
pairs AS (
    SELECT p.carpark_id, f.nearby_id, sqrt((p.x - f.x) ** 2 + (p.y - f.y) ** 2) AS distance_m, lots_available, as_of
    FROM places p JOIN free f ON f.nearby_id <> p.carpark_id
)
SELECT carpark_id, CAST(row_number() OVER (PARTITION BY carpark_id ORDER BY distance_m, nearby_id) AS INTEGER) AS place_rank,
       nearby_id, distance_m, lots_available, as_of
FROM pairs QUALIFY place_rank <= 3
