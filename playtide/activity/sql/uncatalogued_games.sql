WITH ${all_events}, ${catalog}
SELECT appid,
       CASE WHEN appid IN (SELECT appid FROM dim_juego JOIN fact_juego_metricas USING (juego_key)) THEN 'no_genre'
            WHEN appid IN (SELECT appid FROM dim_juego) THEN 'no_fact' ELSE 'no_game' END AS reason,
       count(*) FILTER (dataset = 'eventos_juegos') AS game_events,
       count(*) FILTER (dataset = 'eventos_foro') AS forum_events,
       count(*) FILTER (dataset = 'logs_servidor') AS log_records,
       count(*) FILTER (dataset = 'sensores_servidores') AS sensor_readings,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM all_events ANTI JOIN catalog USING (appid) WHERE appid IS NOT NULL GROUP BY appid
