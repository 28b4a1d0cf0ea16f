WITH ${check_runs}
SELECT dataset, freshness = 'fresh' AS ok, freshness AS status, latest_ts, ${age_minutes} AS antiguedad_min
FROM check_runs WHERE run_ts = TIMESTAMP '2026-09-10 12:00'
