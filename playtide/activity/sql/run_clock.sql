WITH ${player_events}
SELECT dataset, '20260910T120000.000000Z' AS run, count(*) FILTER (day = DATE '2026-09-10') AS n_today,
       count(*) FILTER (event_ts >= TIMESTAMP '2026-09-10 11:55') AS n_in_window
FROM player_events GROUP BY dataset
