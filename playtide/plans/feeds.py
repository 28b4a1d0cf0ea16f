"""Definitions of the four event feeds: labels, allowed values and parsers.

Every event has `appid`, `event_ts` and `day`, the UTC date of `event_ts`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.time import DAY, LOCAL_ZONE, utc_day
from playtide.operators.parsing import (
    convert_types,
    drop_header_rows,
    event_time_iso,
    event_time_local,
    parse_csv_lines,
)
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS, SENSOR_READINGS, SERVER_LOGS

# The fields of a log line, in order, and the types of the numeric ones.
LOG_FIELDS = (
    "log_id",
    "appid",
    "host",
    "ip_origen",
    "estado_servidor",
    "ping_ms",
    "fecha_log",
)
LOG_NUMERIC_TYPES = {"log_id": "bigint", "appid": "bigint", "ping_ms": "double"}

# Values that producers emit in each feed's category column.
GAME_ACTIONS = ("compra", "review", "jugada", "descarga", "actualizacion")
FORUM_ACTIONS = ("post_creado", "comentario", "upvote", "reporte", "share")
LOG_STATES = ("ONLINE", "WARNING", "ERROR", "TIMEOUT")
SENSOR_STATES = ("online", "degradado", "mantenimiento")

# Valid ranges (inclusive) for the metrics that producers emit.
QUANTITY_RANGE = (1, 500)
PING_RANGE = (10, 999)
CPU_RANGE = (0, 100)
LATENCY_RANGE = (0, 999)

PURCHASE = "compra"
REPORT = "reporte"
WRITTEN_ACTIONS = ("post_creado", "comentario")
FAILURE_STATES = ("ERROR", "TIMEOUT")
ONLINE, DEGRADED, MAINTENANCE = SENSOR_STATES


def parse_game_rows(raw: DataFrame, zone: str) -> DataFrame:
    return event_time_local(raw, "fecha_evento", zone=zone)


def parse_forum_rows(raw: DataFrame, zone: str) -> DataFrame:
    return event_time_iso(raw, "fecha_evento")


def parse_log_lines(
    raw: DataFrame, zone: str, fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Parse non-header lines into typed columns. Malformed lines are kept and flagged as `corrupt`."""
    parsed_df = parse_csv_lines(drop_header_rows(raw, fields), fields)
    return event_time_local(
        convert_types(parsed_df, LOG_NUMERIC_TYPES), "fecha_log", zone=zone
    )


def parse_sensor_rows(raw: DataFrame, zone: str) -> DataFrame:
    return raw.withColumn("day", utc_day("event_ts"))


@dataclass(frozen=True)
class Feed:
    """An event feed, which shares its name with its raw table and daily dataset.

    Attributes:
        type: routing tag; None for sensor readings, which are stored as is.
        fuente: source label.
        category: event type column; `categories` lists its valid values.
        parse: parser that takes the raw rows and the time zone of their local timestamps.
        arrival: ingestion timestamp column.
    """

    name: str
    type: str | None
    fuente: str
    category: str
    categories: tuple[str, ...]
    parse: Callable[[DataFrame, str], DataFrame]
    arrival: str = "arrival_ts"

    def possibly_since(self, raw: DataFrame, cutoff: datetime) -> DataFrame:
        """Drop raw rows whose event time is definitely before `cutoff`, using predicate pushdown.

        The event time is either the arrival time or the reported time. A one-day margin is safe because no time
        zone is a full day behind UTC.
        """
        arrived_since_cutoff = F.col(self.arrival) >= cutoff
        if "fecha_evento" in raw.columns:
            return raw.filter(
                arrived_since_cutoff
                | (F.col("fecha_evento") >= (cutoff - DAY).date().isoformat())
            )
        return raw.filter(arrived_since_cutoff) if self.arrival == "event_ts" else raw

    def events(self, raw: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
        return drop_malformed(self.parse(raw, zone))


FEEDS = {
    feed.name: feed
    for feed in (
        Feed(
            GAME_EVENTS,
            "mysql",
            "mysql_eventos_juegos",
            "evento",
            GAME_ACTIONS,
            parse_game_rows,
        ),
        Feed(
            FORUM_EVENTS,
            "mongodb",
            "mongodb_eventos_foro",
            "tipo_interaccion",
            FORUM_ACTIONS,
            parse_forum_rows,
        ),
        Feed(
            SERVER_LOGS,
            "csv_logs",
            "csv_logs_servidor",
            "estado_servidor",
            LOG_STATES,
            parse_log_lines,
        ),
        Feed(
            SENSOR_READINGS,
            None,
            "python_sensores_directo",
            "estado_servidor",
            SENSOR_STATES,
            parse_sensor_rows,
            arrival="event_ts",
        ),
    )
}
ROUTED_FEEDS = (GAME_EVENTS, FORUM_EVENTS, SERVER_LOGS)
PLAYER_FEEDS = (GAME_EVENTS, FORUM_EVENTS)


def drop_malformed(df: DataFrame) -> DataFrame:
    """Drop malformed log lines from parsed rows."""
    return (
        df.filter(~F.col("corrupt").eqNullSafe(True)).drop("corrupt")
        if "corrupt" in df.columns
        else df
    )


def filter_logs_by_state(logs: DataFrame, states: Sequence[str]) -> DataFrame:
    """Keep logs that exactly match one of `states`. On raw logs, a substring prefilter avoids parsing most lines."""
    if "linea" in logs.columns:
        contains_state = F.lit(False)
        for state in states:
            contains_state |= F.col("linea").contains(state)
        logs = logs.filter(contains_state)
    return logs.filter(F.col("estado_servidor").isin(*states))


def server_state() -> Column:
    """Lowercase the server state so that logs and sensors can be compared. Whitespace is not trimmed."""
    return F.lower("estado_servidor")


def valid_cpu() -> Column:
    """Return the CPU reading if it is a valid percentage, otherwise null."""
    return F.when(F.col("uso_cpu_pct").between(*CPU_RANGE), F.col("uso_cpu_pct"))


def valid_latency() -> Column:
    return F.when(F.col("latencia_ms").between(*LATENCY_RANGE), F.col("latencia_ms"))


def valid_players() -> Column:
    return F.when(F.col("jugadores_activos") >= 0, F.col("jugadores_activos"))
