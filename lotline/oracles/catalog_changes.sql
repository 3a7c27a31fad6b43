, one_record AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_ts, carpark_id
                                     ORDER BY page_offset DESC, record_id DESC) AS rn
        FROM records) WHERE rn = 1
),
fetches AS (
    SELECT batch_ts, lead(batch_ts) OVER (ORDER BY batch_ts) AS next_ts
    FROM (SELECT DISTINCT batch_ts FROM one_record)
),
earlier AS (
    SELECT f.next_ts AS ts, r.* FROM one_record r JOIN fetches f USING (batch_ts)
    WHERE f.next_ts IS NOT NULL
),
later AS (
    SELECT r.batch_ts AS ts, r.* FROM one_record r
    WHERE r.batch_ts > (SELECT min(batch_ts) FROM one_record)
)
SELECT coalesce(l.ts, e.ts) AS batch_ts, coalesce(l.carpark_id, e.carpark_id) AS carpark_id,
       CASE WHEN e.ts IS NULL THEN 'added'
            WHEN l.ts IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM earlier e FULL OUTER JOIN later l
  ON e.ts = l.ts AND e.carpark_id IS NOT DISTINCT FROM l.carpark_id
WHERE e.ts IS NULL OR l.ts IS NULL
   OR e.carpark_location IS DISTINCT FROM l.carpark_location
   OR e.carpark_latitude IS DISTINCT FROM l.carpark_latitude
   OR e.carpark_longitude IS DISTINCT FROM l.carpark_longitude
