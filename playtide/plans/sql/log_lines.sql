log_lines AS (
    SELECT archivo, num_linea, linea, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
           CASE WHEN regexp_full_match(linea || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(linea || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM logs_servidor
    WHERE linea <> 'log_id,appid,host,ip_origen,estado_servidor,ping_ms,fecha_log'
)
