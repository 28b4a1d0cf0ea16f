WITH ${game_events},
prices AS (
    SELECT appid, make_timestamp(epoch_us(load_ts)) AS loaded, price
    FROM fact_juego_metricas JOIN dim_juego USING (juego_key)
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY appid, load_ts)
)
SELECT e.appid, day, count(*) AS n_purchases, sum(cantidad)::BIGINT AS units,
       count(*) FILTER (price IS NULL) AS n_unpriced, coalesce(sum(cantidad * price), 0)::DECIMAL(28, 2) AS total_value
FROM game_events e ASOF LEFT JOIN prices p ON e.appid = p.appid AND event_ts >= loaded
WHERE evento = 'compra' AND e.appid IS NOT NULL AND cantidad BETWEEN 1 AND 500 GROUP BY ALL
