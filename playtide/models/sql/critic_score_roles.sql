SELECT juego_key, CASE WHEN metacritic_score BETWEEN 1 AND 100 THEN metacritic_score END AS known_score,
       CASE WHEN known_score IS NULL THEN 'unrated' WHEN juego_key % 5 = 0 THEN 'holdout' ELSE 'train' END
FROM fact_juego_metricas WHERE juego_key IS NOT NULL
QUALIFY fact_id = max(fact_id) OVER (PARTITION BY juego_key)
