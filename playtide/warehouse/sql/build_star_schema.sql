WITH ${delivery}
SELECT appid, name, json_extract_string(document, '$.genres[0]') AS genero,
       json_extract_string(document, '$.developers[0]') AS desarrollador,
       json_extract_string(document, '$.publishers[0]') AS publisher,
       release_date AS fecha, (year(release_date) // 10 * 10) || 's' AS decada,
       price, pct_pos_total, average_playtime_forever, metacritic_score
FROM latest_rows LEFT JOIN latest_metadata USING (appid)
