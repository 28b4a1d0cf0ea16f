WITH ${player_events}, ${catalog},
activity AS (
    SELECT appid, ${served_counters} FROM (SELECT *, 1 AS n_events FROM player_events)
    WHERE appid IS NOT NULL AND event_ts >= TIMESTAMP '2026-09-10 11:55' GROUP BY appid
)
SELECT activity.*, 5 AS ventana_minutos, TIMESTAMP '2026-09-10 12:00' AS event_ts, nombre_juego, genero,
       price::DOUBLE AS price, metacritic_score, pct_pos_total
FROM activity LEFT JOIN catalog USING (appid)
