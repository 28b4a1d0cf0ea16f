${log_lines},
log_records AS (
    SELECT archivo, num_linea, linea, arrival_ts,
           CASE WHEN regexp_full_match(fields[1], '-?\d+') THEN try_cast(fields[1] AS BIGINT) END AS log_id,
           CASE WHEN regexp_full_match(fields[2], '-?\d+') THEN try_cast(fields[2] AS BIGINT) END AS appid,
           fields[3] AS host, fields[4] AS ip_origen, fields[5] AS estado_servidor,
           CASE WHEN regexp_full_match(fields[6], '-?\d+(\.\d+)?') AND isfinite(try_cast(fields[6] AS DOUBLE))
                THEN try_cast(fields[6] AS DOUBLE) END AS ping_ms,
           fields[7] AS fecha_log, coalesce(stated, arrival_ts) AS event_ts, stated IS NULL AS ts_parse_failed,
           event_ts::DATE AS day
    FROM (SELECT *, fields[7] AS time_text, ${local_time} AS stated FROM log_lines WHERE len(fields) = 7)
)
