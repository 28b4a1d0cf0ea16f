WITH ${player_events}
SELECT dataset, appid, event_ts FROM player_events WHERE event_ts >= TIMESTAMP '2026-09-10 11:55'
