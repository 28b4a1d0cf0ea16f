WITH ${forum_events}, ${log_records},
reports AS (
    SELECT DISTINCT object_id, appid, event_ts AS report_ts FROM forum_events
    WHERE tipo_interaccion = 'reporte' AND appid IS NOT NULL
),
failures AS (SELECT appid, event_ts FROM log_records WHERE estado_servidor IN ('ERROR', 'TIMEOUT'))
SELECT r.*, count(event_ts) AS n_failures, max(event_ts) AS last_failure_ts
FROM reports r
LEFT JOIN failures f ON f.appid = r.appid AND event_ts BETWEEN report_ts - INTERVAL 5 MINUTE AND report_ts
GROUP BY ALL
