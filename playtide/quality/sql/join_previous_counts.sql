WITH ${check_runs}
SELECT dataset, conteo_actual, run_ts, conteo_anterior FROM check_runs WHERE run_ts = TIMESTAMP '2026-09-10 12:00'
