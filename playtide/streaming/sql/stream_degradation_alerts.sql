WITH ${episodes}
SELECT servidor_id, start_ts AS started_ts, third_ts AS alert_ts, n_readings, followed_at AS closed_ts,
       CASE WHEN followed_at IS NULL THEN 'open' WHEN followed_at > end_ts + INTERVAL 60 SECOND THEN 'silence'
            ELSE 'state_change' END AS outcome
FROM episodes WHERE state = 'degradado' AND n_readings >= 3
