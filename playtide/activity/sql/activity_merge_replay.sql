WITH ${player_events}, ${catalog},
runs AS (
    FROM generate_series(TIMESTAMP '2026-09-01 00:05', TIMESTAMP '2026-09-10 12:00', INTERVAL 5 MINUTE) AS t (run_ts)
),
busiest AS (
    SELECT run_ts, dataset, appid, count(*) AS n_events
    FROM runs JOIN player_events ON arrival_ts <= run_ts AND event_ts >= run_ts - INTERVAL 5 MINUTE
    WHERE appid IS NOT NULL GROUP BY run_ts, dataset, appid
    QUALIFY row_number() OVER (PARTITION BY run_ts, dataset ORDER BY n_events DESC, appid) <= 100
),
activity AS (SELECT run_ts, appid, ${served_counters} FROM busiest GROUP BY run_ts, appid)
SELECT activity.*, nombre_juego, genero FROM activity LEFT JOIN catalog USING (appid)
