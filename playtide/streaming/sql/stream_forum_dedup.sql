WITH ${forum_events}
SELECT object_id, appid, tipo_interaccion, usuario_id, comentario, arrival_ts, event_ts, day
FROM forum_events QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY arrival_ts) = 1
