WITH ${all_events}
SELECT dataset, type, day, count(*) AS n_events FROM all_events WHERE type IS NOT NULL GROUP BY ALL
