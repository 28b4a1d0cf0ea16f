WITH ${check_runs}
SELECT run_ts, dataset, latest_ts, ${age_minutes} AS antiguedad_min, freshness AS status, freshness = 'fresh' AS ok,
       freshness = 'fresh' AND last_arrival < run_ts - INTERVAL 30 MINUTE AS masked
FROM check_runs
