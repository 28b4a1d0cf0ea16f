WITH ${game_events},
hourly AS (
    SELECT appid, date_trunc('hour', event_ts) AS hour_start, count(*) AS n FROM game_events GROUP BY ALL
),
games AS (
    SELECT appid, count(*) / 192 AS flat, TIMESTAMP '2026-09-09' + to_hours(unnest(range(24))) AS hour_start
    FROM game_events WHERE appid IS NOT NULL AND day BETWEEN '2026-09-01' AND '2026-09-08' GROUP BY appid
)
SELECT g.*, coalesce(a.n, 0) AS truth, coalesce(y.n, 0) AS yesterday
FROM games g LEFT JOIN hourly a USING (appid, hour_start)
LEFT JOIN hourly y ON y.appid = g.appid AND y.hour_start = g.hour_start - INTERVAL 1 DAY
