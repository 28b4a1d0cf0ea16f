SELECT 'mysql' AS type, appid, id FROM eventos_juegos
UNION ALL BY NAME SELECT 'mongodb' AS type, appid, object_id FROM eventos_foro
UNION ALL BY NAME SELECT 'csv_logs' AS type, num_linea FROM logs_servidor
UNION ALL BY NAME SELECT appid, servidor_id FROM sensores_servidores
