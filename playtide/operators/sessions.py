"""Sessionization of events per key, based on an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.time import to_micros, micros_between, time_slot


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Pre-aggregate events into partial sessions (`start_ts`, `end_ts` and `aggs`) without sorting.

    Events in the same slot of length `gap` always share a session, so they can be combined before the shuffle.
    """
    return (
        events.groupBy(*keys, time_slot(time_col, gap).alias("_slot"))
        .agg(F.min(time_col).alias("start_ts"), F.max(time_col).alias("end_ts"), *aggs)
        .drop("_slot")
    )


def sessionize(
    partial_sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Replace each partial session's `start_ts` and `end_ts` with the bounds of its full session.

    Inactivity of exactly `gap` does not end a session. Partial sessions may overlap and have any length, so
    existing sessions can be passed in again with new events. The window processes one row per key and slot, so
    its size depends on the time range rather than the event volume. Keys must not be null.
    """
    slotted = partial_sessions.withColumn("_slot", time_slot("start_ts", gap))
    slot_bounds = slotted.groupBy(*keys, "_slot").agg(
        F.min("start_ts").alias("_first"), F.max("end_ts").alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(previous_max_end, "_first") > to_micros(gap), F.lit(True)
    )
    session_bounds = (
        slot_bounds.withColumn("_opening", F.when(is_new_session, F.col("_first")))
        .withColumn("start_ts", F.max("_opening").over(window))
        .withColumn(
            "end_ts", F.max("_last").over(Window.partitionBy(*keys, "start_ts"))
        )
        .select(*keys, "_slot", "start_ts", "end_ts")
    )
    return (
        slotted.drop("start_ts", "end_ts")
        .join(session_bounds, [*keys, "_slot"])
        .select(*partial_sessions.columns)
    )
