"""Sensor reading reports. Exact duplicates are counted once, and no single task holds a server's full history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName
from playtide.functions.numbers import sum_where
from playtide.functions.time import (
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    next_slot,
    shift_time,
    slot_start,
    time_slot,
    utc_day,
)
from playtide.operators.ranking import deduplicate_by_key
from playtide.operators.runs import StateRuns
from playtide.operators.timeline import SLICE_WIDTH, with_rolling_aggregates
from playtide.plans.feeds import (
    DEGRADED,
    MAINTENANCE,
    ONLINE,
    SENSOR_STATES,
    server_state,
    valid_cpu,
)

# A server is considered silent when the gap between its readings exceeds this threshold.
SILENCE_THRESHOLD = 60 * SECOND


def deduplicate_readings(readings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select distinct rows of server, timestamp and `columns`. Duplicates are combined map-side, before the shuffle."""
    return readings.select("servidor_id", "event_ts", *columns).distinct()


def run_end_reason(open_label: str, max_gap: timedelta = SILENCE_THRESHOLD) -> Column:
    """Return why a run of readings ended: `silence`, `state_change`, or `open_label` if there is no later reading."""
    gap_exceeded = micros_between("end_ts", "next_ts") > to_micros(max_gap)
    return (
        F.when(F.isnull("next_ts"), open_label)
        .when(gap_exceeded, "silence")
        .otherwise("state_change")
    )


def state_episodes(
    readings: DataFrame, max_gap: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Group each server's consecutive readings of the same state into episodes, with peak CPU load and end reason."""
    states = deduplicate_readings(
        readings, server_state().alias("state"), valid_cpu().alias("peak_cpu")
    )
    episodes = StateRuns(["servidor_id"], "state", max_gap, maxima=["peak_cpu"]).find(
        states, "event_ts"
    )
    end_reason = run_end_reason("end_of_data", max_gap).alias("ended_by")
    return episodes.select(
        "servidor_id",
        "start_ts",
        "end_ts",
        "state",
        "n_readings",
        "peak_cpu",
        end_reason,
    )


def availability(readings: DataFrame, state_ttl: timedelta = 30 * SECOND) -> DataFrame:
    """Compute seconds in each state and availability, online / (online + degraded), per server and day.

    A state is valid until the next reading, for at most `state_ttl`. Each reading is exploded into every time slice
    it can overlap and clipped to the slice bounds, so slices are independent and day boundaries need no special case.
    """
    expires_at = shift_time("event_ts", state_ttl)
    slices = F.sequence(
        time_slot("event_ts", SLICE_WIDTH), next_slot(expires_at, SLICE_WIDTH) - 1
    )
    next_ts = F.lead("event_ts").over(
        Window.partitionBy("servidor_id", "slice").orderBy("event_ts")
    )
    start = F.greatest("event_ts", slot_start("slice", SLICE_WIDTH))
    end = F.least(next_ts, expires_at, slot_start(F.col("slice") + 1, SLICE_WIDTH))
    state = F.col("state")
    state_conditions = {
        "online_s": state == ONLINE,
        "degraded_s": state == DEGRADED,
        "maintenance_s": state == MAINTENANCE,
        "unknown_s": state.isNull() | ~state.isin(*SENSOR_STATES),
    }
    return (
        deduplicate_readings(readings, server_state().alias("state"))
        .withColumn("slice", F.explode(slices))
        .withColumn("held", micros_between(start, end))
        .filter(F.col("held") > 0)
        .groupBy("servidor_id", utc_day(slot_start("slice", SLICE_WIDTH)).alias("day"))
        .agg(
            *[
                (sum_where(cond, "held") / to_micros(SECOND)).alias(name)
                for name, cond in state_conditions.items()
            ]
        )
        .withColumn(
            "availability",
            F.try_divide("online_s", F.col("online_s") + F.col("degraded_s")),
        )
    )


def rolling_cpu_stats(
    readings: DataFrame, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute the rolling count, mean and max of each server's valid CPU values over `lookback` at every reading."""
    cpu = F.col("cpu")
    sums = {"n_valid": F.when(cpu.isNotNull(), 1), "total": cpu}
    cpu_readings = deduplicate_readings(readings, valid_cpu().alias("cpu"))
    return with_rolling_aggregates(
        cpu_readings, ["servidor_id"], "event_ts", lookback, sums, {"max_cpu": cpu}
    ).select(
        "servidor_id",
        "event_ts",
        "n_valid",
        F.try_divide("total", "n_valid").alias("avg_cpu"),
        "max_cpu",
    )


def peak_players(readings: DataFrame) -> DataFrame:
    """Compute each game's daily peak player count, summing each server's latest valid reading per minute."""
    valid_readings = readings.filter(
        F.isnotnull("appid") & (F.col("jugadores_activos") >= 0)
    ).select(
        "servidor_id",
        floor_time("event_ts", MINUTE).alias("minute"),
        "event_ts",
        "appid",
        "jugadores_activos",
    )
    players_per_minute = (
        deduplicate_by_key(valid_readings, ["servidor_id", "minute"], "event_ts")
        .groupBy("appid", "minute")
        .agg(F.sum("jugadores_activos").alias("players"), F.count("*").alias("servers"))
    )
    peak = F.min(F.struct(-F.col("players"), "minute", "servers"))
    return players_per_minute.groupBy("appid", utc_day("minute").alias("day")).agg(
        F.max("players").alias("peak_players"),
        peak["minute"].alias("peak_minute"),
        peak["servers"].alias("servers_at_peak"),
        F.count("*").cast("int").alias("n_minutes"),
        F.avg("players").alias("avg_players"),
    )
