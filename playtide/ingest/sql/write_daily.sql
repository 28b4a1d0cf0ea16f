WITH ${game_events}
SELECT day, count(*) AS n_events, max(event_ts) AS last_ts FROM game_events GROUP BY day
