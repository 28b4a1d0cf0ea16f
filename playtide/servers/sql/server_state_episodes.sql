WITH ${episodes}
SELECT servidor_id, start_ts, end_ts, state, n_readings, peak_cpu,
       CASE WHEN followed_at IS NULL THEN 'end_of_data' WHEN followed_at > end_ts + INTERVAL 60 SECOND THEN 'silence'
            ELSE 'state_change' END AS ended_by
FROM episodes
