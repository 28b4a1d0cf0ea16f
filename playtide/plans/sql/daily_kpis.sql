daily_kpis AS (
    SELECT 'genero' AS dimension, nombre_genero AS categoria, ${kpi_measures}, DATE '2026-09-10' AS fecha_calculo
    FROM fact_juego_metricas JOIN dim_genero USING (genero_key) GROUP BY nombre_genero
    UNION ALL
    SELECT 'decada', decada, ${kpi_measures}, DATE '2026-09-10'
    FROM fact_juego_metricas JOIN dim_fecha USING (fecha_key) GROUP BY decada
),
stored_kpis AS (
    SELECT * REPLACE (total_juegos::INTEGER AS total_juegos,
                      try_cast(pct_pos_promedio AS DECIMAL(5, 2)) AS pct_pos_promedio)
    FROM daily_kpis
    WHERE dimension NOT IN (
        SELECT dimension FROM daily_kpis
        WHERE categoria IS NULL OR length(categoria) > 150 OR abs(pct_pos_promedio) >= 1000
    )
)
