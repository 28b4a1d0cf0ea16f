WITH ${readings}
SELECT day, count(*) AS n_events, max(event_ts) AS last_ts FROM readings GROUP BY day
