SELECT fact_id, price::DOUBLE AS price FROM fact_juego_metricas
