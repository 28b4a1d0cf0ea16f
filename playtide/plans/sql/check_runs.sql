${all_events},
runs AS (
    FROM generate_series(TIMESTAMP '2026-09-01 00:10', TIMESTAMP '2026-09-10 12:00', INTERVAL 10 MINUTE) AS t (run_ts)
),
arrived AS (
    SELECT DISTINCT dataset, arrival_ts, count(*) OVER so_far AS n_rows, max(event_ts) OVER so_far AS latest_ts
    FROM all_events WINDOW so_far AS (PARTITION BY dataset ORDER BY arrival_ts)
),
check_runs AS (
    SELECT run_ts, grid.dataset, dataset_place, coalesce(n_rows, 0) AS conteo_actual,
           coalesce(lag(n_rows) OVER (PARTITION BY grid.dataset ORDER BY run_ts), 0) AS conteo_anterior,
           latest_ts, arrival_ts AS last_arrival,
           CASE WHEN latest_ts IS NULL THEN 'empty' WHEN latest_ts >= run_ts - INTERVAL 30 MINUTE THEN 'fresh'
                ELSE 'stale' END AS freshness
    FROM (SELECT * FROM runs, datasets) grid
    ASOF LEFT JOIN arrived ON grid.dataset = arrived.dataset AND run_ts >= arrival_ts
)
