WITH ${all_events}
SELECT dataset, max(event_ts) AS latest_ts FROM datasets LEFT JOIN all_events USING (dataset) GROUP BY dataset
