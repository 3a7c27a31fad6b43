SELECT batch_ts, carpark_id, CAST(sum(total_lots) AS BIGINT) AS total_lots, count(*) AS lot_rows
FROM history GROUP BY 1, 2
