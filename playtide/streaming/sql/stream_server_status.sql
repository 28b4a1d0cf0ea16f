WITH ${readings}
SELECT servidor_id, event_ts AS last_ts, appid, estado_servidor, jugadores_activos, uso_cpu_pct, latencia_ms,
       count(*) OVER (PARTITION BY servidor_id) AS n_readings,
       max(event_ts) FILTER (lower(estado_servidor) = 'online') OVER (PARTITION BY servidor_id) AS last_online_ts
FROM readings QUALIFY row_number() OVER (PARTITION BY servidor_id ORDER BY event_ts DESC) = 1
