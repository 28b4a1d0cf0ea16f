WITH ${all_events}, ${catalog},
profiles AS (
    SELECT appid, day,
           count(*) FILTER (dataset = 'eventos_juegos') AS game_events,
           count(*) FILTER (dataset = 'eventos_foro') AS forum_events,
           count(*) FILTER (dataset = 'logs_servidor') AS log_records,
           count(*) FILTER (dataset = 'sensores_servidores') AS sensor_readings,
           coalesce(sum(cantidad) FILTER (evento = 'compra' AND cantidad > 0), 0)::BIGINT AS units_bought,
           count(DISTINCT usuario_id) AS forum_users,
           avg(if(lower(category) = 'online', 1, 0)) FILTER (dataset = 'logs_servidor') AS log_online_share,
           avg(uso_cpu_pct) FILTER (uso_cpu_pct BETWEEN 0 AND 100) AS avg_cpu
    FROM all_events WHERE appid IS NOT NULL GROUP BY appid, day
)
SELECT profiles.*, nombre_juego, genero FROM profiles LEFT JOIN catalog USING (appid)
