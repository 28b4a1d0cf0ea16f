WITH ${check_runs}
SELECT run_ts, dataset, conteo_anterior, conteo_actual,
       if(conteo_actual > conteo_anterior, 'growing', 'unchanged') AS status,
       conteo_actual > conteo_anterior OR conteo_anterior = 0 AS ok
FROM check_runs
