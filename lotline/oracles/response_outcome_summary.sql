SELECT feed, CAST(batch_ts AS DATE) AS load_date, outcome, count(*) AS attempts
FROM labelled GROUP BY 1, 2, 3
