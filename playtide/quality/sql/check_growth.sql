WITH ${check_runs}
SELECT dataset, conteo_actual > conteo_anterior OR conteo_anterior = 0 AS ok,
       if(conteo_actual > conteo_anterior, 'growing', 'unchanged') AS status, conteo_anterior, conteo_actual
FROM check_runs WHERE run_ts = TIMESTAMP '2026-09-10 12:00'
