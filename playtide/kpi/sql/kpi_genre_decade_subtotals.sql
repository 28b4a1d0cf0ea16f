SELECT ['both', 'genero', 'decada', 'total'][grouping(nombre_genero, decada) + 1] AS level,
       nombre_genero AS genero, decada, ${kpi_measures}, count(DISTINCT juego_key) AS n_games,
       (median((price * 1000)::BIGINT)::BIGINT * 0.001)::DECIMAL(11, 3) AS median_price
FROM fact_juego_metricas JOIN dim_genero USING (genero_key) JOIN dim_fecha USING (fecha_key)
GROUP BY CUBE (nombre_genero, decada) HAVING count(*) > 0
