WITH ${check_runs}
SELECT dataset, conteo_anterior, conteo_actual, conteo_actual AS saved_count
FROM check_runs WHERE run_ts = TIMESTAMP '2026-09-10 12:00'
