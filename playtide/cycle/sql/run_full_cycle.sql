WITH ${all_events}, ${daily_kpis},
runs (run_ts) AS (VALUES (TIMESTAMP '2026-09-10 11:50'), (TIMESTAMP '2026-09-10 12:00')),
busiest AS (
    SELECT run_ts, appid
    FROM runs JOIN all_events ON arrival_ts <= run_ts AND event_ts >= run_ts - INTERVAL 5 MINUTE
    WHERE appid IS NOT NULL AND dataset IN ('eventos_juegos', 'eventos_foro') GROUP BY run_ts, dataset, appid
    QUALIFY row_number() OVER (PARTITION BY run_ts, dataset ORDER BY count(*) DESC, appid) <= 100
),
stored AS (
    SELECT dataset, arrival_ts, event_ts FROM all_events
    UNION ALL
    SELECT 'actividad_enriquecida', run_ts, run_ts FROM (SELECT DISTINCT * FROM busiest)
),
sizes AS (
    SELECT run_ts, d.dataset, count(event_ts) AS n_rows, max(event_ts) AS latest_ts
    FROM runs CROSS JOIN (SELECT dataset FROM datasets UNION ALL SELECT 'actividad_enriquecida') d
    LEFT JOIN stored s ON s.dataset = d.dataset AND arrival_ts <= run_ts GROUP BY ALL
),
checked AS (
    SELECT *, n_rows > lag(n_rows, 1, 0) OVER by_run OR lag(n_rows, 1, 0) OVER by_run = 0 AS growth_ok,
           (latest_ts >= run_ts - INTERVAL 30 MINUTE) IS TRUE AS fresh_ok,
           (SELECT count(*) FROM stored_kpis) AS filas_hoy
    FROM sizes WINDOW by_run AS (PARTITION BY dataset ORDER BY run_ts)
)
SELECT *, (sum(if(growth_ok, 0, 1) + if(fresh_ok, 0, 1)) OVER (PARTITION BY run_ts)
           + if(filas_hoy = 0, 1, 0))::INTEGER AS n_problems, n_problems >= 2 AS failed
FROM checked
