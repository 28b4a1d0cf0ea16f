${player_events},
on_time_counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
           dataset, appid, count(*) AS n_events
    FROM player_events WHERE appid IS NOT NULL AND arrival_ts < window_start + INTERVAL 6 MINUTE
    GROUP BY window_start, dataset, appid
)
