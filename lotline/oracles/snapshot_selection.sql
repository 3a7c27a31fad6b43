SELECT l.feed, l.page, l.batch_ts, count(*) AS attempts,
       any_value(s.response_id) AS selected_id,
       coalesce(any_value(s.outcome), 'failed') AS state
FROM labelled l
LEFT JOIN selected s ON s.feed = l.feed AND s.page = l.page AND s.batch_ts = l.batch_ts
GROUP BY 1, 2, 3
