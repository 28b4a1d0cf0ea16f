${game_events},
${forum_events},
player_events AS (
    SELECT 'eventos_juegos' AS dataset, appid, event_ts, arrival_ts, day FROM game_events
    UNION ALL
    SELECT 'eventos_foro', appid, event_ts, arrival_ts, day FROM forum_events
)
