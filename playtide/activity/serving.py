"""Serving layer for daily counts per game: a stored batch view plus a speed layer of events that arrived later.

The view's arrival-time cutoff is stored as the table version, so counts and cutoff are committed together.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.activity.merge import FEED_COUNTERS, feed_count_columns
from playtide.functions.numbers import sum_where
from playtide.functions.time import run_clock
from playtide.operators.frames import union_with_label
from playtide.sinks.tables import Table, accumulate, ensure_table

BATCH_VIEW = "activity_batch_view"
VIEW_SCHEMA = "appid bigint, game_events bigint, forum_events bigint, revised_at timestamp, day date"


def ensure_batch_view(spark: SparkSession, root: str) -> Table:
    return ensure_table(spark, f"{root}/{BATCH_VIEW}", VIEW_SCHEMA, "day")


def get_view_cutoff(view: Table) -> datetime | None:
    """Return the view's exclusive arrival-time cutoff, or None if it has never been populated."""
    version = view.version()
    return datetime.fromisoformat(version) if version else None


def count_arrived_events(
    events: Mapping[str, DataFrame], since: datetime | None, before: datetime | None
) -> DataFrame:
    """Count events per appid and day with `arrival_ts` in [`since`, `before`), returning the batch view's columns."""
    df = union_with_label(events, "appid", "day", "arrival_ts").filter(
        F.isnotnull("appid")
    )
    if since is not None:
        df = df.filter(F.col("arrival_ts") >= since)
    if before is not None:
        df = df.filter(F.col("arrival_ts") < before)
    null_revised_at = F.lit(None).cast("timestamp").alias("revised_at")
    return df.groupBy("appid", "day").agg(
        *feed_count_columns(FEED_COUNTERS), null_revised_at
    )


def update_batch_view(
    view: Table, events: Mapping[str, DataFrame], cutoff: datetime
) -> None:
    """Incrementally add events that arrived since the previous cutoff and before `cutoff`, including late events.

    Only affected day partitions are rewritten. This is a no-op if the view has already reached `cutoff`.
    """
    cutoff = run_clock(cutoff).as_of
    prev_cutoff = get_view_cutoff(view)
    if prev_cutoff is not None and cutoff <= prev_cutoff:
        return
    revised_at = (
        F.when(F.count("*") > 1, F.lit(cutoff))
        .otherwise(F.max("revised_at"))
        .alias("revised_at")
    )
    aggs = [*(F.sum(name).alias(name) for name in FEED_COUNTERS.values()), revised_at]
    accumulate(
        count_arrived_events(events, prev_cutoff, cutoff),
        view,
        ["appid", "day"],
        aggs,
        version=cutoff.isoformat(),
    )


def serve_totals(view: Table, events: Mapping[str, DataFrame]) -> DataFrame:
    """Sum batch and speed layer counts per appid and day. `revised` flags rows incremented by the last batch update."""
    cutoff = get_view_cutoff(view)
    layers = union_with_label(
        {"batch": view.read(), "speed": count_arrived_events(events, cutoff, None)},
        label="layer",
    )
    total_events = F.col("game_events") + F.col("forum_events")
    return layers.groupBy("appid", "day").agg(
        *[
            sum_where(F.col("layer") == layer, total_events).alias(f"{layer}_events")
            for layer in ("batch", "speed")
        ],
        *[F.sum(name).alias(name) for name in FEED_COUNTERS.values()],
        (F.count_if(F.col("revised_at") == F.lit(cutoff)) > 0).alias("revised"),
    )
