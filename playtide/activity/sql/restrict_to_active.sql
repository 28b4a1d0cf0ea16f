WITH ${catalog}, ${player_events}
SELECT appid, fact_id, nombre_juego, genero, price, metacritic_score, pct_pos_total FROM catalog_entries
WHERE appid IN (SELECT appid FROM player_events WHERE event_ts >= TIMESTAMP '2026-09-10 11:55')
