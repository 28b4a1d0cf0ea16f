WITH ${log_lines},
old_lines AS (
    SELECT archivo, num_linea,
           CASE WHEN regexp_full_match(fields[1], '-?\d+') THEN try_cast(fields[1] AS BIGINT) END AS log_id,
           CASE WHEN regexp_full_match(fields[2], '-?\d+') THEN try_cast(fields[2] AS BIGINT) END AS appid,
           NULL::VARCHAR AS host, NULL::VARCHAR AS ip_origen, fields[3] AS estado_servidor,
           CASE WHEN regexp_full_match(fields[4], '-?\d+(\.\d+)?') THEN try_cast(fields[4] AS DOUBLE) END AS ping_ms,
           ${local_time} AS event_ts, event_ts::DATE AS day
    FROM (SELECT *, fields[5] AS time_text FROM log_lines WHERE len(fields) = 5)
)
SELECT * FROM old_lines WHERE log_id IS NOT NULL AND event_ts IS NOT NULL
