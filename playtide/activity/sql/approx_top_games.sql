WITH ${player_events}
SELECT dataset, day, (row_number() OVER (PARTITION BY dataset, day ORDER BY count(*) DESC, appid))::INTEGER AS place,
       appid, count(*) AS approx_events, (sum(count(*)) OVER (PARTITION BY dataset, day))::BIGINT AS n_total
FROM player_events WHERE appid IS NOT NULL GROUP BY dataset, day, appid QUALIFY place <= 100
