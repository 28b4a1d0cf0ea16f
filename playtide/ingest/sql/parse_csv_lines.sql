WITH ${log_lines}
SELECT archivo, num_linea, f IS NULL AS corrupt, f[1] AS log_id, f[2] AS appid, f[3] AS host, f[4] AS ip_origen,
       f[5] AS estado_servidor, f[6] AS ping_ms, f[7] AS fecha_log
FROM (SELECT *, CASE WHEN len(fields) = 7 THEN fields END AS f FROM log_lines)
