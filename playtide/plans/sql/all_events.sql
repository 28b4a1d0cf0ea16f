${game_events},
${forum_events},
${log_records},
${readings},
all_events AS (
    SELECT 'eventos_juegos' AS dataset, 'mysql' AS type, 'mysql_eventos_juegos' AS fuente, evento AS category, *
    FROM game_events
    UNION ALL BY NAME
    SELECT 'eventos_foro' AS dataset, 'mongodb' AS type, 'mongodb_eventos_foro' AS fuente,
           tipo_interaccion AS category, *
    FROM forum_events
    UNION ALL BY NAME
    SELECT 'logs_servidor' AS dataset, 'csv_logs' AS type, 'csv_logs_servidor' AS fuente, estado_servidor AS category, *
    FROM log_records
    UNION ALL BY NAME
    SELECT 'sensores_servidores' AS dataset, estado_servidor AS category, event_ts AS arrival_ts,
           false AS ts_parse_failed, *
    FROM readings
),
datasets (dataset_place, dataset) AS (
    VALUES (1, 'eventos_juegos'), (2, 'eventos_foro'), (3, 'logs_servidor'), (4, 'sensores_servidores')
)
