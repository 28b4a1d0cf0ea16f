WITH ${forum_events}
SELECT DISTINCT usuario_id, appid, event_ts < DATE '2026-09-08' AS known FROM forum_events
WHERE usuario_id IS NOT NULL AND appid IS NOT NULL AND tipo_interaccion IS DISTINCT FROM 'reporte'
