SELECT appid, coalesce(g.n, 0) AS game_events, coalesce(f.n, 0) AS forum_events
FROM (SELECT appid, count(*) AS n FROM eventos_juegos GROUP BY appid) g
FULL JOIN (SELECT appid, count(*) AS n FROM eventos_foro GROUP BY appid) f USING (appid)
WHERE appid IS NOT NULL
