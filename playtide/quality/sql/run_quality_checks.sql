WITH ${check_runs},
last_run AS (SELECT * FROM check_runs WHERE run_ts = TIMESTAMP '2026-09-10 12:00'),
verdicts AS (
    SELECT 'growth' AS check_name, dataset, conteo_actual > conteo_anterior OR conteo_anterior = 0 AS ok,
           if(conteo_actual > conteo_anterior, 'growing', 'unchanged') AS status, conteo_anterior, conteo_actual,
           NULL::DOUBLE AS antiguedad_min
    FROM last_run
    UNION ALL SELECT 'freshness', dataset, freshness = 'fresh', freshness, NULL, NULL, ${age_minutes} FROM last_run
    UNION ALL SELECT unnest(['growth', 'freshness']), 'actividad_enriquecida', false, 'unreachable', NULL, NULL, NULL
    UNION ALL SELECT 'batch', 'kpi_resumen_juegos', false, 'missing', NULL, NULL, NULL
)
SELECT *, (count(*) FILTER (NOT ok) OVER ())::INTEGER AS n_problems, n_problems >= 2 AS failed FROM verdicts
