WITH ${all_events}
SELECT type, fuente, appid, event_ts FROM all_events
