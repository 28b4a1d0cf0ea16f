"""Server log reports: ping quantiles, server load at the time of each failure, and incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions import with_pushdown_barrier
from playtide.functions.numbers import sum_where
from playtide.functions.time import DAY, MINUTE, shift_time, time_slot
from playtide.operators.frames import union_with_label
from playtide.operators.joins import broadcast_or_salt
from playtide.operators.sessions import build_partial_sessions, sessionize
from playtide.operators.timeline import asof_join
from playtide.plans.feeds import FAILURE_STATES, REPORT, filter_logs_by_state
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS
from playtide.session import materialize

UNHEALTHY_STATES = ("WARNING", *FAILURE_STATES)
PING_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Maps each incident impact metric to its source dataset and the offset applied to the incident's time window.
IMPACT_METRICS = {
    "game_events": (GAME_EVENTS, timedelta()),
    "forum_reports": (FORUM_EVENTS, timedelta()),
    "game_events_day_before": (GAME_EVENTS, -DAY),
}


def ping_quantiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate ping quantiles per game and day, with a relative rank error of at most `1 / accuracy`."""
    quantiles = F.percentile_approx("ping_ms", list(PING_QUANTILES.values()), accuracy)
    return (
        logs.filter(F.isnotnull("appid") & (F.col("ping_ms") >= 0))
        .groupBy("appid", "day")
        .agg(
            F.count("*").alias("n_pings"),
            F.min("ping_ms").alias("min_ms"),
            F.max("ping_ms").alias("max_ms"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(PING_QUANTILES)
            ],
        )
    )


def with_sensor_state(
    logs: DataFrame, readings: DataFrame, tolerance: timedelta = 30 * MINUTE
) -> DataFrame:
    """As-of join each unhealthy log record to its game's latest sensor reading within `tolerance`.

    Ties are broken by the lowest server ID.
    """
    unhealthy = filter_logs_by_state(logs, UNHEALTHY_STATES).select(
        "archivo",
        "num_linea",
        "appid",
        F.col("estado_servidor").alias("log_state"),
        F.col("event_ts").alias("log_ts"),
    )
    sensor_states = readings.select(
        "appid",
        "servidor_id",
        F.col("event_ts").alias("sensor_ts"),
        F.col("estado_servidor").alias("sensor_state"),
        "uso_cpu_pct",
        "jugadores_activos",
    )
    joined = asof_join(
        materialize(unhealthy),
        sensor_states,
        ["appid"],
        "log_ts",
        "sensor_ts",
        tolerance,
    )
    return joined.select(*unhealthy.columns, *sensor_states.drop("appid").columns)


def incidents(
    logs: DataFrame, gap: timedelta = 5 * MINUTE, min_failures: int = 3
) -> DataFrame:
    """Sessionize each game's failures into incidents of at least `min_failures`, each within `gap` of the previous."""
    failures = filter_logs_by_state(logs, FAILURE_STATES).filter(F.isnotnull("appid"))
    partials = materialize(
        build_partial_sessions(
            failures, ["appid", "host"], "event_ts", gap, F.count("*").alias("n")
        )
    )
    return (
        sessionize(partials, ["appid"], gap)
        .groupBy("appid", "start_ts", "end_ts")
        .agg(F.sum("n").alias("n_failures"), F.count_distinct("host").alias("n_hosts"))
        .filter(F.col("n_failures") >= min_failures)
    )


def incident_impact(
    logs: DataFrame,
    game_events: DataFrame,
    forum_events: DataFrame,
    gap: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return each incident with its game's event and forum report counts, from its start until `gap` after its end.

    Time windows are split into slots and joined to the events on game and slot. A game's windows never overlap and
    are at least one slot long, so each event joins to at most two of them per metric.
    """
    incidents_df = materialize(incidents(logs, gap))

    def build_window(metric: str, dataset: str, offset: timedelta) -> Column:
        bounds = shift_time("start_ts", offset).alias("since"), shift_time(
            "end_ts", gap + offset
        ).alias("until")
        return F.struct(
            F.lit(metric).alias("measure"), F.lit(dataset).alias("dataset"), *bounds
        )

    slots = incidents_df.select(
        "appid",
        "start_ts",
        F.inline(
            F.array(
                *[build_window(name, *spec) for name, spec in IMPACT_METRICS.items()]
            )
        ),
    ).withColumn(
        "slot", F.explode(F.sequence(time_slot("since", gap), time_slot("until", gap)))
    )
    # Game events are distinguished by ID. Forum rows can be exact duplicates, so pre-aggregate them.
    reports = (
        forum_events.filter(F.col("tipo_interaccion") == REPORT)
        .groupBy("appid", "event_ts")
        .count()
    )
    feeds = {
        GAME_EVENTS: game_events.withColumn("count", F.lit(1)),
        FORUM_EVENTS: reports,
    }
    events = (
        union_with_label(feeds)
        .withColumn("at", with_pushdown_barrier("event_ts"))
        .withColumn("slot", time_slot("at", gap))
    )
    impacts = (
        broadcast_or_salt(events, slots, ["dataset", "appid", "slot"], by=["id", "at"])
        .filter(F.col("at").between(F.col("since"), F.col("until")))
        .groupBy("appid", "start_ts")
        .agg(
            *[
                sum_where(F.col("measure") == metric, "count").alias(metric)
                for metric in IMPACT_METRICS
            ]
        )
    )
    return incidents_df.join(impacts, ["appid", "start_ts"], "left").fillna(
        0, list(IMPACT_METRICS)
    )
