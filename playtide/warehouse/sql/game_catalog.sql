WITH ${catalog}
SELECT appid, fact_id, nombre_juego, genero, price, metacritic_score, pct_pos_total, decada,
       nombre_desarrollador AS desarrollador, nombre_publisher AS publisher,
       (SELECT count(*) FROM catalog_entries e WHERE e.appid = catalog.appid) AS n_facts
FROM catalog
LEFT JOIN dim_fecha USING (fecha_key)
LEFT JOIN dim_desarrollador USING (desarrollador_key)
LEFT JOIN dim_publisher USING (publisher_key)
