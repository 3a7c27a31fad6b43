SELECT batch_ts, carpark_id, lot_type, count(*) AS rows,
       count(DISTINCT lots_available) AS distinct_values
FROM history GROUP BY 1, 2, 3 HAVING count(*) > 1
