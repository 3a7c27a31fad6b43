, header_fields AS (
    SELECT file_name, landed_at, text,
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
    FROM line_text WHERE line_no = 1
),
headers AS (
    SELECT file_name, landed_at,
           list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS names,
           list_sum(list_transform(raw, lambda x: length(x) + 1)) = length(text) + 1 AS well_formed
    FROM header_fields
),
bindings AS (
    SELECT file_name, landed_at,
           coalesce(well_formed AND list_sort(names) = ['carpark_number', 'lot_type', 'lots_available', 'timestamp', 'total_lots'], false) AS header_ok,
           list_position(names, 'timestamp') AS i0, list_position(names, 'carpark_number') AS i1,
           list_position(names, 'lot_type') AS i2, list_position(names, 'lots_available') AS i3,
           list_position(names, 'total_lots') AS i4
    FROM headers
),
bound AS (
    SELECT f.file_name, f.landed_at, f.line_no, f.shape_ok,
           f.v[b.i0] AS d, f.v[b.i1] AS carpark_id, f.v[b.i2] AS lot_type, f.v[b.i3] AS la, f.v[b.i4] AS tl
    FROM fields f JOIN bindings b USING (file_name, landed_at)
    WHERE b.header_ok
),
judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  OR regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?')
                THEN TRY_CAST(regexp_replace(d, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) END AS date_time
    FROM bound
),
bad_by_header AS (
    SELECT DISTINCT file_name, landed_at FROM judged
    WHERE NOT shape_ok OR date_time IS NULL
       OR (la IS NOT NULL AND NOT coalesce(regexp_full_match(la, '[+-]?[0-9]+') AND TRY_CAST(la AS INTEGER) IS NOT NULL, false))
       OR (tl IS NOT NULL AND NOT coalesce(regexp_full_match(tl, '[+-]?[0-9]+') AND TRY_CAST(tl AS INTEGER) IS NOT NULL, false))
),
accepted_by_header AS (
    SELECT c.file_name, c.landed_at FROM copies c
    JOIN bindings b ON b.file_name = c.file_name AND b.landed_at = c.landed_at AND b.header_ok
    WHERE c.landed_at = c.last_landed
      AND NOT EXISTS (SELECT 1 FROM bad_by_header x WHERE x.file_name = c.file_name AND x.landed_at = c.landed_at)
)
SELECT CAST(regexp_extract(j.file_name, '^zone([0-9]{2})/carpark_([0-9]{8}T[0-9]{6})\.csv$', 1) AS INTEGER) AS region,
       strptime(regexp_extract(j.file_name, '^zone([0-9]{2})/carpark_([0-9]{8}T[0-9]{6})\.csv$', 2), '%Y%m%dT%H%M%S') AS batch_ts,
       j.date_time, j.carpark_id, j.lot_type, CAST(j.la AS INTEGER) AS lots_available,
       CAST(j.tl AS INTEGER) AS total_lots, j.file_name, j.line_no
FROM judged j JOIN accepted_by_header a USING (file_name, landed_at)
