WITH ${player_events}
SELECT appid, day,
       count(*) FILTER (arrival_ts < DATE '2026-09-10') AS batch_events,
       count(*) FILTER (arrival_ts >= DATE '2026-09-10') AS speed_events,
       count(*) FILTER (dataset = 'eventos_juegos') AS game_events,
       count(*) FILTER (dataset = 'eventos_foro') AS forum_events,
       bool_or(arrival_ts < DATE '2026-09-09') AND bool_or(arrival_ts::DATE = DATE '2026-09-09') AS revised
FROM player_events WHERE appid IS NOT NULL GROUP BY appid, day
