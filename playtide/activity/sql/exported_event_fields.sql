WITH ${game_events}, ${catalog}
SELECT id, appid, evento, cantidad, pais, nombre_juego, genero, price, event_ts, fact_id
FROM game_events LEFT JOIN catalog USING (appid) ORDER BY id
