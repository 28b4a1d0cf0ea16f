WITH ${all_events},
hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-09-01', TIMESTAMP '2026-09-10 11:00', INTERVAL 1 HOUR)) AS hour_start
),
arrived AS (SELECT dataset, date_trunc('hour', arrival_ts) AS hour_start, count(*) AS n FROM all_events GROUP BY ALL),
volumes AS (
    SELECT dataset, hour_start, coalesce(n, 0) AS n_events
    FROM (SELECT * FROM datasets, hours) LEFT JOIN arrived USING (dataset, hour_start)
),
compared AS (
    SELECT v.*, CASE WHEN count(p.n_events) >= 3 THEN median(p.n_events) END AS baseline
    FROM volumes v LEFT JOIN volumes p
      ON p.dataset = v.dataset AND hour(p.hour_start) = hour(v.hour_start)
     AND p.hour_start BETWEEN v.hour_start - INTERVAL 7 DAY AND v.hour_start - INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN n_events < baseline / 2 THEN 'drop'
               WHEN n_events > baseline * 2 THEN 'surge' ELSE 'normal' END AS status
FROM compared
