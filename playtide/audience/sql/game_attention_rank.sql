WITH RECURSIVE ${forum_events},
documents AS (FROM forum_events QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY arrival_ts) = 1),
visits AS MATERIALIZED (
    SELECT lag(appid) OVER (PARTITION BY usuario_id ORDER BY event_ts, object_id) AS source, appid
    FROM documents WHERE usuario_id IS NOT NULL AND appid IS NOT NULL
),
moves AS MATERIALIZED (FROM visits WHERE source <> appid),
games AS MATERIALIZED (
    SELECT appid, (SELECT count(*) FROM moves m WHERE m.appid = g.appid) AS moves_in,
           (SELECT count(*) FROM moves m WHERE m.source = g.appid) AS moves_out, count(*) OVER () AS n_games
    FROM (SELECT DISTINCT appid FROM visits) g
),
scores (iteration, appid, moves_in, moves_out, n_games, score) AS (
    SELECT 0, *, 1 / n_games FROM games
    UNION ALL
    SELECT iteration + 1, appid, moves_in, moves_out, n_games,
           0.15 / n_games + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n_games)
    FROM scores
    LEFT JOIN (SELECT m.appid, sum(score / moves_out) AS received
               FROM moves m JOIN scores s ON s.appid = m.source GROUP BY m.appid) USING (appid)
    WHERE iteration < 20
)
SELECT appid, moves_in, moves_out, score FROM scores WHERE iteration = 20
