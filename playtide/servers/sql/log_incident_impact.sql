WITH ${log_records}, ${game_events}, ${forum_events},
failures AS (
    SELECT appid, host, event_ts,
           event_ts <= lag(event_ts) OVER (PARTITION BY appid ORDER BY event_ts) + INTERVAL 5 MINUTE AS continues
    FROM log_records WHERE appid IS NOT NULL AND estado_servidor IN ('ERROR', 'TIMEOUT')
),
incidents AS (
    SELECT appid, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_failures,
           count(DISTINCT host) AS n_hosts
    FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY appid ORDER BY event_ts) AS burst FROM failures)
    GROUP BY appid, burst HAVING count(*) >= 3
)
SELECT *,
       (SELECT count(*) FROM game_events e
        WHERE e.appid = i.appid AND event_ts BETWEEN start_ts AND end_ts + INTERVAL 5 MINUTE) AS game_events,
       (SELECT count(*) FROM forum_events e
        WHERE e.appid = i.appid AND event_ts BETWEEN start_ts AND end_ts + INTERVAL 5 MINUTE
          AND tipo_interaccion = 'reporte') AS forum_reports,
       (SELECT count(*) FROM game_events e
        WHERE e.appid = i.appid
          AND event_ts + INTERVAL 24 HOUR BETWEEN start_ts AND end_ts + INTERVAL 5 MINUTE) AS game_events_day_before
FROM incidents i
