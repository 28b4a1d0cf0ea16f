"""Names and declared schemas of the input tables and of the stored daily datasets."""

GAME_EVENTS = "eventos_juegos"
FORUM_EVENTS = "eventos_foro"
SERVER_LOGS = "logs_servidor"
SENSOR_READINGS = "sensores_servidores"
FEED_NAMES = (GAME_EVENTS, FORUM_EVENTS, SERVER_LOGS, SENSOR_READINGS)

# Readings from load tests on a separate fleet. This table is not a feed.
TRIAL_READINGS = "sensores_ensayo"

FACTS = "fact_juego_metricas"
GAMES = "dim_juego"
GENRES = "dim_genero"
DATES = "dim_fecha"
DEVELOPERS = "dim_desarrollador"
PUBLISHERS = "dim_publisher"
DELIVERY_ROWS = "catalogo_juegos"
DELIVERY_METADATA = "catalogo_metadatos"

LOG_QUARANTINE = "logs_servidor_quarantine"
FORUM_QUARANTINE = "eventos_foro_quarantine"
ENRICHED_ACTIVITY = "actividad_enriquecida"
KPI_SUMMARY = "kpi_resumen_juegos"
SENSOR_INDEX = "sensores-servidores"

# Join key between each star schema dimension and the fact table.
DIMENSION_KEYS = {
    GAMES: "juego_key",
    GENRES: "genero_key",
    DATES: "fecha_key",
    DEVELOPERS: "desarrollador_key",
    PUBLISHERS: "publisher_key",
}

TABLES = {
    GAME_EVENTS: (
        "id bigint, appid bigint, evento string, cantidad int, fecha_evento string, pais string, "
        "ip_origen string, arrival_ts timestamp"
    ),
    FORUM_EVENTS: (
        "object_id string, appid bigint, tipo_interaccion string, usuario_id bigint, nombre_usuario string, "
        "fecha_evento string, comentario string, arrival_ts timestamp"
    ),
    SERVER_LOGS: "archivo string, num_linea bigint, linea string, arrival_ts timestamp",
    SENSOR_READINGS: (
        "servidor_id string, appid bigint, nombre_juego string, host string, ip_origen string, "
        "estado_servidor string, jugadores_activos int, uso_cpu_pct double, latencia_ms int, fuente string, "
        "event_ts timestamp"
    ),
    FACTS: (
        "fact_id bigint, juego_key bigint, genero_key bigint, fecha_key bigint, desarrollador_key bigint, "
        "publisher_key bigint, price decimal(10,2), pct_pos_total int, average_playtime_forever int, "
        "metacritic_score int, num_reviews_total int, load_ts timestamp"
    ),
    GAMES: "juego_key bigint, appid bigint, name string",
    GENRES: "genero_key bigint, nombre_genero string",
    DATES: "fecha_key bigint, fecha date, anio int, decada string",
    DEVELOPERS: "desarrollador_key bigint, nombre_desarrollador string",
    PUBLISHERS: "publisher_key bigint, nombre_publisher string",
    DELIVERY_ROWS: (
        "fila bigint, appid bigint, name string, release_date string, price string, pct_pos_total string, "
        "average_playtime_forever string, metacritic_score string"
    ),
    DELIVERY_METADATA: "fila bigint, appid bigint, documento string",
}
TABLES[TRIAL_READINGS] = TABLES[SENSOR_READINGS]

_ENVELOPE = "arrival_ts timestamp, type string, fuente string, event_ts timestamp, ts_parse_failed boolean"

# Stored columns of each daily dataset, without the partition columns `day` and `batch_id`.
DATASETS = {
    GAME_EVENTS: (
        "id bigint, appid bigint, evento string, cantidad int, fecha_evento string, pais string, "
        f"ip_origen string, {_ENVELOPE}"
    ),
    FORUM_EVENTS: (
        "appid bigint, tipo_interaccion string, usuario_id bigint, nombre_usuario string, "
        f"fecha_evento string, comentario string, {_ENVELOPE}"
    ),
    SERVER_LOGS: (
        "archivo string, num_linea bigint, log_id bigint, appid bigint, host string, ip_origen string, "
        f"estado_servidor string, ping_ms double, fecha_log string, {_ENVELOPE}"
    ),
    SENSOR_READINGS: TABLES[SENSOR_READINGS],
    LOG_QUARANTINE: TABLES[SERVER_LOGS],
    FORUM_QUARANTINE: "archivo string, linea string, arrival_ts timestamp",
    ENRICHED_ACTIVITY: (
        "appid bigint, eventos_mysql_ultimos_min bigint, eventos_foro_ultimos_min bigint, "
        "ventana_minutos int, event_ts timestamp, nombre_juego string, genero string, price double, "
        "metacritic_score int, pct_pos_total int, feeds_down string"
    ),
}


def column_names(schema: str) -> list[str]:
    """Extract the column names from a flat DDL schema string in the format used above."""
    return [column.split()[0] for column in schema.split(", ")]
