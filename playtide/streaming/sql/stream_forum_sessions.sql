WITH ${forum_events},
marked AS (
    SELECT *, event_ts <= lag(event_ts) OVER (PARTITION BY usuario_id ORDER BY event_ts) + INTERVAL 30 MINUTE
              AS continues
    FROM forum_events WHERE usuario_id IS NOT NULL
)
SELECT usuario_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_events,
       count(DISTINCT appid) AS n_games,
       count(*) FILTER (tipo_interaccion IN ('post_creado', 'comentario')) AS n_written
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY usuario_id ORDER BY event_ts) AS visit FROM marked)
GROUP BY usuario_id, visit
