, tried AS (
    SELECT *, row_number() OVER (PARTITION BY feed, page, batch_ts ORDER BY fetched_at, response_id) AS nth,
           outcome = 'ok' OR (outcome = 'empty' AND feed = 'carpark_availability') AS passed
    FROM labelled
),
landed AS (
    SELECT feed, page, batch_ts, min(nth) AS tries, arg_min(response_id, nth) AS response_id
    FROM tried WHERE passed AND nth <= 6 GROUP BY feed, page, batch_ts
),
spans AS (
    SELECT table_name, min(batch_ts) AS lo, max(batch_ts) AS hi FROM attempts
    WHERE table_name <> 'carpark_info_responses' GROUP BY table_name
),
told AS (
    SELECT l.page, l.batch_ts,
           [CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER) END FOR v IN
            [t.body -> 'result' ->> 'offset', t.body -> 'result' ->> 'limit', t.body -> 'result' ->> 'total']] AS n
    FROM landed l JOIN (SELECT response_id, feed, page, batch_ts, CASE WHEN outcome = 'ok' AND feed = 'carpark_info' THEN body END AS body FROM tried) t USING (response_id, feed, page, batch_ts) WHERE l.feed = 'carpark_info'
),
wanted AS (
    SELECT feed, page, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS batch_ts
    FROM (SELECT DISTINCT table_name, feed, page FROM attempts) JOIN spans USING (table_name)
    UNION
    SELECT feed, page, batch_ts FROM attempts WHERE feed = 'carpark_info'
    UNION
    SELECT 'carpark_info', CAST(page - n[1] + unnest(generate_series(0, n[3] - 1, n[2])) AS INTEGER), batch_ts
    FROM told WHERE n[1] IS NOT NULL AND n[2] >= 1 AND n[3] >= 1
)
SELECT feed, page, batch_ts, CAST(coalesce(tries, 6) AS INTEGER) AS tries, response_id
FROM wanted LEFT JOIN landed USING (feed, page, batch_ts)
