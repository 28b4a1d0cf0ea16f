WITH ${all_events},
judged AS (
    SELECT dataset, day, (appid >= 1) IS NOT TRUE AS no_appid, ts_parse_failed AS bad_time,
           (CASE dataset
                WHEN 'eventos_juegos' THEN category IN ('compra', 'review', 'jugada', 'descarga', 'actualizacion')
                WHEN 'eventos_foro' THEN category IN ('post_creado', 'comentario', 'upvote', 'reporte', 'share')
                WHEN 'logs_servidor' THEN category IN ('ONLINE', 'WARNING', 'ERROR', 'TIMEOUT')
                ELSE category IN ('online', 'degradado', 'mantenimiento') END) IS NOT TRUE AS bad_category,
           (CASE dataset
                WHEN 'eventos_juegos' THEN cantidad BETWEEN 1 AND 500
                WHEN 'eventos_foro' THEN comentario IS NULL OR category IN ('post_creado', 'comentario')
                WHEN 'logs_servidor' THEN ping_ms BETWEEN 10 AND 999
                ELSE uso_cpu_pct BETWEEN 0 AND 100 END) IS NOT TRUE AS bad_value
    FROM all_events
)
SELECT dataset, day, count(*) AS n_events, count(*) FILTER (no_appid) AS n_no_appid,
       count(*) FILTER (bad_category) AS n_bad_category, count(*) FILTER (bad_time) AS n_bad_time,
       count(*) FILTER (bad_value) AS n_bad_value,
       count(*) FILTER (NOT (no_appid OR bad_category OR bad_time OR bad_value)) AS n_clean
FROM judged GROUP BY ALL
