WITH ${game_events},
cleaned AS (SELECT * REPLACE (nullif(lower(trim(pais, ' ')), '') AS pais) FROM game_events),
counted AS (SELECT *, count(*) OVER (PARTITION BY day, pais, appid) AS game_total FROM cleaned)
SELECT day, pais, count(*) FILTER (evento = 'compra') AS n_compra, count(*) FILTER (evento = 'review') AS n_review,
       count(*) FILTER (evento = 'jugada') AS n_jugada, count(*) FILTER (evento = 'descarga') AS n_descarga,
       count(*) FILTER (evento = 'actualizacion') AS n_actualizacion,
       count(*) - n_compra - n_review - n_jugada - n_descarga - n_actualizacion AS n_other,
       count(DISTINCT ip_origen) AS n_addresses,
       first(appid ORDER BY game_total DESC, appid) FILTER (appid IS NOT NULL) AS top_appid,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM counted GROUP BY day, pais
