SELECT publisher_key, precio_promedio
FROM (SELECT publisher_key, ${kpi_measures} FROM fact_juego_metricas GROUP BY publisher_key)
