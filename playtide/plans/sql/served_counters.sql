coalesce(sum(n_events) FILTER (dataset = 'eventos_juegos'), 0)::BIGINT AS eventos_mysql_ultimos_min,
coalesce(sum(n_events) FILTER (dataset = 'eventos_foro'), 0)::BIGINT AS eventos_foro_ultimos_min
