SELECT s.page AS region, s.batch_ts,
       TRY_CAST(regexp_replace(it.value ->> 'timestamp', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS date_time,
       cp.value ->> 'carpark_number' AS carpark_id, lot.value ->> 'lot_type' AS lot_type,
       CASE WHEN regexp_full_match(lot.value ->> 'lots_available', '[+-]?[0-9]+')
            THEN TRY_CAST(lot.value ->> 'lots_available' AS INTEGER) END AS lots_available,
       CASE WHEN regexp_full_match(lot.value ->> 'total_lots', '[+-]?[0-9]+')
            THEN TRY_CAST(lot.value ->> 'total_lots' AS INTEGER) END AS total_lots
FROM selected s, json_each(s.body, '$.items') it, json_each(it.value, '$.carpark_data') cp,
     json_each(cp.value, '$.carpark_info') lot
WHERE s.feed = 'carpark_availability'
