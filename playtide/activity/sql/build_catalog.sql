WITH ${catalog}
SELECT appid, fact_id, nombre_juego, genero, price, metacritic_score, pct_pos_total FROM catalog_entries
