WITH ${player_events}, ${catalog},
counts AS (
    SELECT day, genero, appid, nombre_juego, count(*) AS n_events
    FROM player_events JOIN catalog USING (appid) WHERE genero IS NOT NULL GROUP BY ALL
)
SELECT day, genero, (row_number() OVER (PARTITION BY day, genero ORDER BY n_events DESC, appid))::INTEGER AS place,
       appid, nombre_juego, n_events, n_events / sum(n_events) OVER (PARTITION BY day, genero) AS share
FROM counts QUALIFY place <= 10
