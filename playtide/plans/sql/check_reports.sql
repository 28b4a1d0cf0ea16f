${check_runs},
problems AS (
    SELECT run_ts, dataset_place AS position, 'CONTEO — ' || dataset || ': unchanged' AS problem
    FROM check_runs WHERE conteo_actual = conteo_anterior AND conteo_actual > 0
    UNION ALL
    SELECT run_ts, 4 + dataset_place, 'FRESCURA — ' || dataset || ': ' || freshness
    FROM check_runs WHERE freshness <> 'fresh'
),
reports AS (
    SELECT run_ts, count(problem)::INTEGER AS n_problems,
           coalesce(string_agg(problem, '; ' ORDER BY position), 'OK') AS report
    FROM runs LEFT JOIN problems USING (run_ts) GROUP BY run_ts
)
