WITH dates AS (SELECT DATE '2026-09-01' + unnest(range(10))::INTEGER AS fecha_calculo),
history AS (
    SELECT fecha_calculo, nombre_genero AS categoria, ${kpi_measures}
    FROM fact_juego_metricas JOIN dim_genero USING (genero_key)
    JOIN dates ON make_timestamp(epoch_us(load_ts))::DATE <= fecha_calculo
    WHERE nombre_genero IS NOT NULL GROUP BY fecha_calculo, nombre_genero
)
SELECT h.*, h.total_juegos - p.total_juegos AS total_change,
       (h.precio_promedio - p.precio_promedio)::DECIMAL(11, 2) AS precio_change
FROM history h LEFT JOIN history p ON p.categoria = h.categoria AND p.fecha_calculo = h.fecha_calculo - 1
