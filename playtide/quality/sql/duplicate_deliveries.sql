WITH ${all_events},
sets AS (
    SELECT 'eventos_juegos' AS dataset, min(arrival_ts)::DATE AS day, count(*) AS copies
    FROM game_events GROUP BY appid, evento, cantidad, fecha_evento, pais, ip_origen
    UNION ALL SELECT 'eventos_foro', min(arrival_ts)::DATE, count(*) FROM forum_events GROUP BY object_id
    UNION ALL SELECT 'logs_servidor', min(arrival_ts)::DATE, count(*) FROM log_records GROUP BY linea
    UNION ALL SELECT 'sensores_servidores', event_ts::DATE, count(*) FROM readings GROUP BY servidor_id, event_ts
)
SELECT dataset, day, count(*) AS n_distinct, sum(copies)::BIGINT AS n_rows, n_rows - n_distinct AS n_extra,
       count(*) FILTER (copies > 1) AS n_repeated, max(copies) AS max_copies
FROM sets GROUP BY dataset, day
