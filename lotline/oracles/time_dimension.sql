SELECT date_time, CAST(hour(date_time) AS INTEGER) AS hour, CAST(day(date_time) AS INTEGER) AS day,
       CAST(weekofyear(date_time) AS INTEGER) AS week, CAST(month(date_time) AS INTEGER) AS month,
       CAST(year(date_time) AS INTEGER) AS year, CAST(dayofweek(date_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT date_time FROM history)
