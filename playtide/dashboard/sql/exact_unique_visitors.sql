WITH ${game_events}
SELECT ['game_day', 'game', 'day'][grouping(appid, day) + 1], appid, day, count(*), count(DISTINCT ip_origen)
FROM game_events WHERE appid IS NOT NULL AND ip_origen <> '' GROUP BY GROUPING SETS ((appid, day), appid, day)
