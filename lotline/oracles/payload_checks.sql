SELECT table_name, response_id, feed, batch_ts, outcome,
       outcome = 'ok' OR (outcome = 'empty' AND feed = 'carpark_availability') AS passed
FROM labelled
