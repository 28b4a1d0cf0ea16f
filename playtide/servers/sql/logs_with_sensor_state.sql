WITH ${log_records}, ${readings}
SELECT archivo, num_linea, l.appid, l.estado_servidor AS log_state, l.event_ts AS log_ts, servidor_id,
       r.event_ts AS sensor_ts, r.estado_servidor AS sensor_state, uso_cpu_pct, jugadores_activos
FROM log_records l
LEFT JOIN readings r ON r.appid = l.appid AND r.event_ts BETWEEN l.event_ts - INTERVAL 30 MINUTE AND l.event_ts
WHERE l.estado_servidor IN ('WARNING', 'ERROR', 'TIMEOUT')
QUALIFY row_number() OVER (PARTITION BY archivo, num_linea ORDER BY r.event_ts DESC, servidor_id) = 1
