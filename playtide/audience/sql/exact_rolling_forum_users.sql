WITH ${forum_events},
visits AS (SELECT * FROM forum_events WHERE usuario_id IS NOT NULL)
SELECT d.appid, d.day, count(*) FILTER (v.day = d.day), count(DISTINCT usuario_id) FILTER (v.day = d.day),
       count(DISTINCT usuario_id)
FROM (SELECT DISTINCT appid, day FROM visits) d
JOIN visits v ON v.appid = d.appid AND v.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
