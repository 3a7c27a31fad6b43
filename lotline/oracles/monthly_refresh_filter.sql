SELECT t AS batch_ts
FROM (SELECT unnest(generate_series(min(batch_ts), max(batch_ts), INTERVAL 10 MINUTE)) AS t
      FROM weather_responses)
WHERE day(t) = 25 AND hour(t) = 3 AND minute(t) = 0 AND second(t) = 0
