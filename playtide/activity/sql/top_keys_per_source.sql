WITH ${player_events}
SELECT dataset, appid, count(*) AS n_events FROM player_events WHERE appid IS NOT NULL GROUP BY dataset, appid
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY n_events DESC, appid) <= 100
