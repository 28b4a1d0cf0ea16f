SELECT id, appid, 'mysql' AS type, 'mysql_eventos_juegos' AS fuente FROM eventos_juegos
