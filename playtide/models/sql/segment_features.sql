SELECT juego_key, fact_id, pct_pos_total AS reception, ln(1 + price) AS cost,
       ln(1 + average_playtime_forever) AS playtime, ln(1 + num_reviews_total) AS reach
FROM (FROM fact_juego_metricas QUALIFY fact_id = max(fact_id) OVER (PARTITION BY juego_key))
WHERE juego_key IS NOT NULL AND price >= 0 AND pct_pos_total >= 0 AND average_playtime_forever >= 0
  AND num_reviews_total >= 0
