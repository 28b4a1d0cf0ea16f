WITH ${player_events}
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, dataset, appid, count(*) AS n_events
FROM player_events WHERE appid IS NOT NULL AND arrival_ts < window_start + INTERVAL 6 MINUTE GROUP BY ALL
