typed_rows AS (
    SELECT fila, appid, name,
           CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date NOT LIKE '0000%'
                THEN try_cast(release_date AS DATE) END AS release_date,
           CASE WHEN regexp_full_match(price, '-?\d+(\.\d+)?') AND abs(try_cast(price AS DECIMAL(38, 2))) < 1e8
                THEN try_cast(price AS DECIMAL(10, 2)) END AS price,
           CASE WHEN regexp_full_match(pct_pos_total, '-?\d+')
                THEN try_cast(pct_pos_total AS INTEGER) END AS pct_pos_total,
           CASE WHEN regexp_full_match(average_playtime_forever, '-?\d+')
                THEN try_cast(average_playtime_forever AS INTEGER) END AS average_playtime_forever,
           CASE WHEN regexp_full_match(metacritic_score, '-?\d+')
                THEN try_cast(metacritic_score AS INTEGER) END AS metacritic_score
    FROM catalogo_juegos
),
latest_rows AS (
    SELECT * FROM typed_rows WHERE appid IS NOT NULL QUALIFY fila = max(fila) OVER (PARTITION BY appid)
),
latest_metadata AS (
    SELECT fila, appid,
           CASE WHEN json_valid(documento) AND regexp_matches(documento, '^\s*\{') THEN documento END AS document
    FROM catalogo_metadatos WHERE appid IS NOT NULL QUALIFY fila = max(fila) OVER (PARTITION BY appid)
)
