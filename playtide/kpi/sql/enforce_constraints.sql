WITH ${daily_kpis},
all_kpis AS (
    SELECT * EXCLUDE (fecha_calculo) FROM daily_kpis
    UNION ALL
    SELECT 'desarrollador', nombre_desarrollador, ${kpi_measures}
    FROM fact_juego_metricas JOIN dim_desarrollador USING (desarrollador_key) GROUP BY nombre_desarrollador
    UNION ALL
    SELECT 'publisher', nombre_publisher, ${kpi_measures}
    FROM fact_juego_metricas JOIN dim_publisher USING (publisher_key) GROUP BY nombre_publisher
)
SELECT dimension, categoria, DATE '2026-09-10' AS fecha_calculo,
       CASE WHEN categoria IS NULL THEN 'null_key' WHEN length(categoria) > 150 THEN 'too_long'
            WHEN abs(pct_pos_promedio) >= 1000 THEN 'overflow' END AS violation
FROM all_kpis WHERE violation IS NOT NULL
