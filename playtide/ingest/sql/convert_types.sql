WITH ${log_records}
SELECT archivo, num_linea, log_id, appid, ping_ms FROM log_records
