, copy_lines AS (
    SELECT file_name, landed_at,
           count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '') AS data_lines
    FROM availability_lines GROUP BY 1, 2
)
SELECT file_name, landed_at,
       CASE WHEN regexp_full_match(file_name, 'zone[0-9]{2}/carpark_[0-9]{8}T[0-9]{6}\.csv')
            THEN CAST(regexp_extract(file_name, '^zone([0-9]{2})/', 1) AS INTEGER) END AS region,
       CASE WHEN regexp_full_match(file_name, 'zone[0-9]{2}/carpark_[0-9]{8}T[0-9]{6}\.csv')
            THEN strptime(regexp_extract(file_name, '_([0-9]{8}T[0-9]{6})\.csv$', 1), '%Y%m%dT%H%M%S') END AS batch_ts,
       data_lines,
       landed_at = max(landed_at) OVER (PARTITION BY file_name) AS is_latest
FROM copy_lines
