SELECT * EXCLUDE (object_id, arrival_ts) FROM eventos_foro
