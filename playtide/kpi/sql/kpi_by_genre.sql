SELECT nombre_genero AS categoria, ${kpi_measures}
FROM fact_juego_metricas JOIN dim_genero USING (genero_key) GROUP BY nombre_genero
