WITH ${all_events}
SELECT dataset, count(event_ts) AS conteo_actual, true AS reachable
FROM datasets LEFT JOIN all_events USING (dataset) GROUP BY dataset
UNION ALL SELECT 'actividad_enriquecida', 0, false
