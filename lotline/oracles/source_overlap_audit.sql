, both_ticks AS (
    SELECT DISTINCT j.region, j.batch_ts FROM json_snapshots j
    JOIN accepted a ON a.region = j.region AND a.batch_ts = j.batch_ts
),
j AS (SELECT r.* FROM json_rows r JOIN both_ticks b USING (region, batch_ts)),
c AS (SELECT r.* FROM csv_rows r JOIN both_ticks b USING (region, batch_ts)),
jd AS (SELECT region, batch_ts, carpark_id, lot_type, lots_available, total_lots, count(*) AS n FROM j GROUP BY ALL),
cd AS (SELECT region, batch_ts, carpark_id, lot_type, lots_available, total_lots, count(*) AS n FROM c GROUP BY ALL),
diff AS (
    SELECT coalesce(jd.region, cd.region) AS region, coalesce(jd.batch_ts, cd.batch_ts) AS batch_ts,
           coalesce(jd.n, 0) AS jn, coalesce(cd.n, 0) AS cn
    FROM jd FULL OUTER JOIN cd
      ON jd.region = cd.region AND jd.batch_ts = cd.batch_ts
     AND jd.carpark_id IS NOT DISTINCT FROM cd.carpark_id AND jd.lot_type IS NOT DISTINCT FROM cd.lot_type
     AND jd.lots_available IS NOT DISTINCT FROM cd.lots_available
     AND jd.total_lots IS NOT DISTINCT FROM cd.total_lots
)
SELECT b.region, b.batch_ts, CAST(coalesce(sum(d.jn), 0) AS BIGINT) AS json_rows,
       CAST(coalesce(sum(d.cn), 0) AS BIGINT) AS csv_rows,
       coalesce(bool_and(d.jn = d.cn), true) AS same
FROM both_ticks b LEFT JOIN diff d USING (region, batch_ts)
GROUP BY 1, 2
