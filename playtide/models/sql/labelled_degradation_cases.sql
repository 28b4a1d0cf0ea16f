WITH ${distinct_readings}
SELECT servidor_id, event_ts, cpu, event_ts >= DATE '2026-09-08' AS scored,
       coalesce(bool_or(state = 'degradado') OVER (
           PARTITION BY servidor_id ORDER BY event_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECOND FOLLOWING
       ), false) AS truth
FROM distinct_readings QUALIFY state = 'online' AND cpu IS NOT NULL
