SELECT DATE '2026-09-10' AS fecha_calculo, nombre_genero AS categoria, ${kpi_measures}
FROM fact_juego_metricas JOIN dim_genero USING (genero_key)
WHERE nombre_genero IS NOT NULL AND load_ts < TIMESTAMPTZ '2026-09-11 00:00:00Z' GROUP BY nombre_genero
