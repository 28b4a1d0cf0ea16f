WITH ${catalog},
audiences AS (
    SELECT genero, list(DISTINCT usuario_id) AS users FROM eventos_foro JOIN catalog USING (appid)
    WHERE usuario_id IS NOT NULL GROUP BY genero
)
SELECT a.genero, b.genero AS other, list_unique(a.users || b.users), len(list_intersect(a.users, b.users))
FROM audiences a JOIN audiences b ON a.genero < b.genero
