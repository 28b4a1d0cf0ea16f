WITH ${all_events}
SELECT dataset, count(event_ts) AS conteo_actual FROM datasets LEFT JOIN all_events USING (dataset) GROUP BY dataset
