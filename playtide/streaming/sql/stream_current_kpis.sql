WITH newest AS (
    SELECT * FROM fact_juego_metricas WHERE juego_key IS NOT NULL
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY juego_key)
)
SELECT nombre_genero AS categoria, ${kpi_measures}
FROM newest JOIN dim_genero USING (genero_key) WHERE nombre_genero IS NOT NULL GROUP BY nombre_genero
