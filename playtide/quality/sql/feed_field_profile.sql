WITH ${game_events}, ${forum_events}, ${readings},
cells AS (
    SELECT 'eventos_juegos' AS dataset, arrival_ts::DATE AS day,
           unnest(['id', 'appid', 'cantidad', 'evento', 'fecha_evento', 'pais', 'ip_origen']) AS field,
           unnest([id::VARCHAR, appid::VARCHAR, cantidad::VARCHAR, evento, fecha_evento, pais, ip_origen]) AS value
    FROM game_events
    UNION ALL
    SELECT 'eventos_foro', arrival_ts::DATE,
           unnest(['appid', 'usuario_id',
                   'object_id', 'tipo_interaccion', 'nombre_usuario', 'fecha_evento', 'comentario']),
           unnest([appid::VARCHAR, usuario_id::VARCHAR,
                   object_id, tipo_interaccion, nombre_usuario, fecha_evento, comentario])
    FROM forum_events
    UNION ALL
    SELECT 'sensores_servidores', day,
           unnest(['appid', 'jugadores_activos', 'uso_cpu_pct', 'latencia_ms',
                   'servidor_id', 'nombre_juego', 'host', 'ip_origen', 'estado_servidor', 'fuente']),
           unnest([appid::VARCHAR, jugadores_activos::VARCHAR, if(uso_cpu_pct = 0, '0', uso_cpu_pct::VARCHAR),
                   latencia_ms::VARCHAR, servidor_id, nombre_juego, host, ip_origen, estado_servidor, fuente])
    FROM readings
),
typed AS (
    SELECT *, field NOT IN ('id', 'appid', 'cantidad', 'usuario_id', 'jugadores_activos', 'uso_cpu_pct', 'latencia_ms')
              AS is_text
    FROM cells
)
SELECT dataset, day, field, count(*) AS n_rows, count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       if(is_text, count(*) FILTER (regexp_full_match(value, ' *')), NULL) AS n_blank,
       if(is_text, min(length(value)), NULL)::INTEGER AS min_length,
       if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM typed GROUP BY dataset, day, field, is_text
