WITH ${game_events}
SELECT 'eventos_juegos-' || strftime(day, '%Y.%m.%d') AS indice, count(*) AS n_events FROM game_events GROUP BY ALL
