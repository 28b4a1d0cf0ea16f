WITH ${catalog}, ${player_events},
activity AS (
    SELECT appid, count(*) FILTER (dataset = 'eventos_juegos') AS game_events,
           count(*) FILTER (dataset = 'eventos_foro') AS forum_events
    FROM player_events WHERE appid IS NOT NULL GROUP BY appid
)
SELECT activity.*, nombre_juego, genero, price, metacritic_score, pct_pos_total
FROM activity LEFT JOIN catalog USING (appid)
