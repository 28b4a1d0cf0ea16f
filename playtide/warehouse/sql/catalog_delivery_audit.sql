WITH ${delivery},
delivered AS (
    SELECT 'catalogo_juegos' AS source, fila, raw.appid, [
        CASE WHEN raw.appid NOT IN (SELECT appid FROM latest_metadata) THEN 'unmatched' END,
        CASE WHEN coalesce(raw.name, '') = '' THEN 'no_name' END,
        CASE WHEN raw.release_date <> '' AND t.release_date IS NULL THEN 'bad_release_date' END,
        CASE WHEN raw.price <> '' AND t.price IS NULL THEN 'bad_price' END,
        CASE WHEN raw.pct_pos_total <> '' AND t.pct_pos_total IS NULL THEN 'bad_pct_pos_total' END,
        CASE WHEN raw.average_playtime_forever <> '' AND t.average_playtime_forever IS NULL
             THEN 'bad_average_playtime_forever' END,
        CASE WHEN raw.metacritic_score <> '' AND t.metacritic_score IS NULL THEN 'bad_metacritic_score' END
    ] AS problems
    FROM catalogo_juegos raw JOIN typed_rows t USING (fila)
    UNION ALL
    SELECT 'catalogo_metadatos', fila, raw.appid, [
        CASE WHEN raw.appid NOT IN (SELECT appid FROM latest_rows) THEN 'unmatched' END,
        CASE WHEN document IS NULL THEN 'invalid_json' END
    ]
    FROM catalogo_metadatos raw LEFT JOIN latest_metadata USING (fila)
),
judged AS (
    SELECT * REPLACE (CASE WHEN appid IS NULL THEN ['no_appid']
                           WHEN fila < max(fila) OVER (PARTITION BY source, appid) THEN ['superseded']
                           ELSE problems END AS problems)
    FROM delivered
)
SELECT * FROM (SELECT source, fila, unnest(problems) AS problem, appid FROM judged) WHERE problem IS NOT NULL
