, heads AS (
    SELECT c.file_name, c.landed_at, max(t.text) AS header
    FROM (SELECT DISTINCT file_name, landed_at FROM availability_lines) c
    LEFT JOIN line_text t ON t.file_name = c.file_name AND t.landed_at = c.landed_at AND t.line_no = 1
    GROUP BY 1, 2
)
SELECT file_name, landed_at, header,
       coalesce(list_sort(list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                                         lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END))
                = ['carpark_number', 'lot_type', 'lots_available', 'timestamp', 'total_lots']
                AND list_sum(list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                                            lambda x: length(x) + 1)) = length(header) + 1, false) AS same_names
FROM heads
WHERE header IS NULL OR header <> 'timestamp,carpark_number,lot_type,lots_available,total_lots'
