SELECT id, appid, evento FROM eventos_juegos
