catalog_entries AS (
    SELECT f.*, j.appid, j.name AS nombre_juego, g.nombre_genero AS genero
    FROM fact_juego_metricas f JOIN dim_juego j USING (juego_key) JOIN dim_genero g USING (genero_key)
    WHERE j.appid IS NOT NULL
),
catalog AS (
    SELECT * FROM catalog_entries QUALIFY fact_id = max(fact_id) OVER (PARTITION BY appid)
)
