WITH ${player_events}
SELECT dataset, appid, count(*) AS n_events FROM player_events WHERE appid IS NOT NULL GROUP BY ALL
