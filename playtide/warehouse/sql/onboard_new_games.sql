WITH ${delivery},
new_games AS (
    SELECT appid, name, json_extract_string(document, '$.genres[0]') AS genero,
           json_extract_string(document, '$.developers[0]') AS desarrollador,
           json_extract_string(document, '$.publishers[0]') AS publisher, release_date AS fecha,
           price, pct_pos_total, average_playtime_forever, metacritic_score
    FROM latest_rows LEFT JOIN latest_metadata USING (appid) ANTI JOIN dim_juego USING (appid)
),
dates AS (SELECT fecha, first(decada ORDER BY fecha_key) AS stored_decade, true AS held FROM dim_fecha GROUP BY fecha)
SELECT appid, name, genero, desarrollador, publisher, fecha,
       if(held, stored_decade, (year(fecha) // 10 * 10) || 's') AS decada,
       price, pct_pos_total, average_playtime_forever, metacritic_score,
       concat_ws(',',
           CASE WHEN genero IN (SELECT genero FROM new_games EXCEPT SELECT nombre_genero FROM dim_genero) THEN 'genero' END,
           CASE WHEN desarrollador IN (
               SELECT desarrollador FROM new_games EXCEPT SELECT nombre_desarrollador FROM dim_desarrollador
           ) THEN 'desarrollador' END,
           CASE WHEN publisher IN (
               SELECT publisher FROM new_games EXCEPT SELECT nombre_publisher FROM dim_publisher
           ) THEN 'publisher' END,
           CASE WHEN fecha IS NOT NULL AND held IS NULL THEN 'fecha' END) AS added_to,
       genero IS NOT NULL AS catalogued
FROM new_games LEFT JOIN dates USING (fecha)
