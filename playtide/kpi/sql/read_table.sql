SELECT * REPLACE (make_timestamp(epoch_us(load_ts)) AS load_ts) FROM fact_juego_metricas
