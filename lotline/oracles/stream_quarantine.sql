SELECT table_name AS source, CAST(response_id AS VARCHAR) AS item, fetched_at AS arrived_at,
       outcome AS reason
FROM labelled
WHERE NOT (outcome = 'ok' OR (outcome = 'empty' AND feed = 'carpark_availability'))
UNION ALL
SELECT 'availability_lines', file_name, landed_at, 'unparseable' FROM bad_copies
