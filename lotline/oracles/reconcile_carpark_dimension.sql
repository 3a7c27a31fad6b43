SELECT 'reconcile_carpark_dimension' AS "check", 'carpark' AS table_name,
       (SELECT refresh_ts FROM catalog_refresh) AS batch_ts,
       (SELECT count(carpark_id) FROM records WHERE batch_ts = (SELECT refresh_ts FROM catalog_refresh)) AS expected,
       (SELECT count(DISTINCT carpark_id) FROM refresh_dimension) AS actual,
       (SELECT count(carpark_id) FROM records WHERE batch_ts = (SELECT refresh_ts FROM catalog_refresh))
         = (SELECT count(DISTINCT carpark_id) FROM refresh_dimension) AS passed
