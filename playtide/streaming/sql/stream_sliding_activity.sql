WITH ${player_events},
placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM player_events WHERE appid IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, appid,
       count(*) FILTER (dataset = 'eventos_juegos') AS game_events,
       count(*) FILTER (dataset = 'eventos_foro') AS forum_events, max(event_ts) AS last_ts
FROM placed GROUP BY window_start, appid
