WITH ${all_events}
SELECT dataset, day, type, fuente, count(*) AS n_events, count(*) FILTER (ts_parse_failed) AS n_time_failed,
       count(DISTINCT appid) AS n_games, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM all_events WHERE type IS NOT NULL GROUP BY ALL
