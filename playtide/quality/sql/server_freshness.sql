WITH ${log_records}, ${readings},
sent AS (
    SELECT 'sensores_servidores' AS dataset, servidor_id AS sender, event_ts FROM readings
    UNION ALL
    SELECT 'logs_servidor', host, event_ts FROM log_records WHERE host IS NOT NULL
),
gaps AS (
    SELECT *, (epoch_us(event_ts)
               - epoch_us(lag(event_ts) OVER (PARTITION BY dataset, sender ORDER BY event_ts))) / 1e6 AS gap
    FROM sent
)
SELECT dataset, sender, count(*) AS n_events, max(event_ts) AS latest_ts,
       latest_ts >= TIMESTAMP '2026-09-10 11:30' AS ok, count(*) FILTER (gap > 1800) AS n_silences,
       max(gap) FILTER (gap > 0) AS longest_gap_s
FROM gaps GROUP BY dataset, sender
