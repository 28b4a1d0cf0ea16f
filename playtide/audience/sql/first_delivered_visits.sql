WITH ${forum_events},
documents AS (FROM forum_events QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY arrival_ts) = 1)
SELECT usuario_id, event_ts, object_id, appid FROM documents WHERE usuario_id IS NOT NULL AND appid IS NOT NULL
