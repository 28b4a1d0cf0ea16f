WITH ${delivery},
tags AS (SELECT DISTINCT appid, unnest(json_extract_string(document, '$.tags[*].name')) AS tag FROM latest_metadata)
SELECT tag, ${kpi_measures}, count(DISTINCT appid) AS n_games
FROM tags JOIN dim_juego USING (appid) JOIN fact_juego_metricas USING (juego_key)
WHERE tag IS NOT NULL GROUP BY tag
