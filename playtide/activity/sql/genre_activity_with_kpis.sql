WITH ${player_events}, ${catalog}, ${daily_kpis},
recent AS (SELECT * FROM player_events JOIN catalog USING (appid) WHERE event_ts >= TIMESTAMP '2026-09-10 11:45')
SELECT categoria AS genero, total_juegos, precio_promedio, pct_pos_promedio,
       count(*) FILTER (dataset = 'eventos_juegos') AS game_events,
       count(*) FILTER (dataset = 'eventos_foro') AS forum_events, count(DISTINCT appid) AS active_games
FROM daily_kpis LEFT JOIN recent ON categoria = recent.genero
WHERE dimension = 'genero' AND categoria IS NOT NULL
GROUP BY categoria, total_juegos, precio_promedio, pct_pos_promedio
