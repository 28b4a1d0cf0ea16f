WITH companies AS (
    SELECT 'desarrollador' AS dimension, nombre_desarrollador AS categoria, ${kpi_measures}
    FROM fact_juego_metricas JOIN dim_desarrollador USING (desarrollador_key) GROUP BY nombre_desarrollador
    UNION ALL
    SELECT 'publisher', nombre_publisher, ${kpi_measures}
    FROM fact_juego_metricas JOIN dim_publisher USING (publisher_key) GROUP BY nombre_publisher
)
SELECT *, CASE WHEN categoria IS NULL THEN 'null_key' WHEN length(categoria) > 150 THEN 'too_long'
               WHEN abs(pct_pos_promedio) >= 1000 OR total_juegos > 2147483647 THEN 'overflow' END AS violation
FROM companies
