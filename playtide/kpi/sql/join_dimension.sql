SELECT fact_id, genero_key, nombre_genero, price FROM fact_juego_metricas JOIN dim_genero USING (genero_key)
