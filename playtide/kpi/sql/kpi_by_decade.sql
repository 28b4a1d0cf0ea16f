SELECT decada AS categoria, ${kpi_measures}
FROM fact_juego_metricas JOIN dim_fecha USING (fecha_key) GROUP BY decada
