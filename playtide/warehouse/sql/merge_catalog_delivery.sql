WITH ${delivery},
named AS (
    SELECT * FROM dim_juego WHERE appid IS NOT NULL QUALIFY juego_key = max(juego_key) OVER (PARTITION BY appid)
),
measured AS (
    SELECT * EXCLUDE (name, juego_key) FROM fact_juego_metricas JOIN dim_juego USING (juego_key)
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY appid)
),
stored AS (SELECT * FROM named LEFT JOIN measured USING (appid))
SELECT appid,
       CASE WHEN s.juego_key IS NULL THEN 'inserted' WHEN d.fila IS NULL THEN 'absent'
            WHEN (d.name <> '' AND d.name IS DISTINCT FROM s.name)
              OR (d.price IS NOT NULL AND d.price IS DISTINCT FROM s.price)
              OR (d.pct_pos_total IS NOT NULL AND d.pct_pos_total IS DISTINCT FROM s.pct_pos_total)
              OR (d.average_playtime_forever IS NOT NULL
                  AND d.average_playtime_forever IS DISTINCT FROM s.average_playtime_forever)
              OR (d.metacritic_score IS NOT NULL AND d.metacritic_score IS DISTINCT FROM s.metacritic_score)
            THEN 'updated' ELSE 'unchanged' END AS action,
       coalesce(nullif(d.name, ''), s.name) AS name, coalesce(d.price, s.price) AS price,
       coalesce(d.pct_pos_total, s.pct_pos_total) AS pct_pos_total,
       coalesce(d.average_playtime_forever, s.average_playtime_forever) AS average_playtime_forever,
       coalesce(d.metacritic_score, s.metacritic_score) AS metacritic_score
FROM stored s FULL JOIN latest_rows d USING (appid)
