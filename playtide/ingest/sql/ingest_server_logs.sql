WITH ${log_records}
SELECT archivo, num_linea, r.event_ts IS NULL AS corrupt, log_id, appid, host, ip_origen, estado_servidor, ping_ms,
       event_ts, ts_parse_failed, day
FROM log_lines LEFT JOIN log_records r USING (archivo, num_linea)
