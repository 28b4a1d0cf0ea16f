"""Replay scheduled runs of the activity merge for backfills and reconciliation.

A run counts events that have already arrived and whose event time is at most one period before the run. Each event
therefore maps to a range of runs derived from its arrival and event timestamps, which avoids joining events to runs.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.activity.merge import (
    enrich_activity,
    merge_source_counts,
    top_keys_per_source,
)
from playtide.config import Config
from playtide.functions.numbers import decimal_to_double
from playtide.functions.time import (
    MINUTE,
    Schedule,
    next_slot,
    run_clock,
    slot_start,
    time_slot,
    utc_day,
)
from playtide.operators.frames import union_with_label
from playtide.plans.catalog import Catalog, read_catalog
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.schemas import ENRICHED_ACTIVITY
from playtide.session import materialize
from playtide.sinks.daily import append_missing
from playtide.sources.events import EventSource, StoredEvents

MERGE_PERIOD = 5 * MINUTE


def with_run_slots(events: Mapping[str, DataFrame], period: timedelta) -> DataFrame:
    """Union events with a non-null appid and add the time slots of the `first_run` and `last_run` that count each."""
    slot_cols = {
        "first_run": next_slot("arrival_ts", period),
        "last_run": time_slot("event_ts", period) + 1,
    }
    return (
        union_with_label(events, "appid", "day", "arrival_ts", "event_ts")
        .filter(F.isnotnull("appid"))
        .withColumns(slot_cols)
    )


def replay_runs(
    events: Mapping[str, DataFrame],
    catalog: Catalog,
    runs: Schedule,
    k: int | None = 100,
) -> DataFrame:
    """Recompute each scheduled run's serving rows with the current catalog. The lookback equals the run interval."""
    first_slot = F.greatest("first_run", F.lit(runs.first_slot))
    last_slot = F.least("last_run", F.lit(runs.last_slot))
    counts = (
        with_run_slots(events, runs.every)
        .groupBy("dataset", "appid", "first_run", "last_run")
        .count()
        .withColumn(
            "run",
            F.explode(
                F.when(first_slot <= last_slot, F.sequence(first_slot, last_slot))
            ),
        )
        .groupBy("run", "dataset", "appid")
        .agg(F.sum("count").alias("n_events"))
    )
    activity = materialize(
        merge_source_counts(
            top_keys_per_source(counts, k, ["run"]), keys=["run", "appid"]
        )
    )
    serving_cols = {
        "price": decimal_to_double("price"),
        "ventana_minutos": F.lit(runs.every // MINUTE),
        "event_ts": slot_start("run", runs.every),
        "day": utc_day(slot_start("run", runs.every)),
    }
    return enrich_activity(activity, catalog).withColumns(serving_cols).drop("run")


def backfill_runs(
    spark: SparkSession,
    config: Config,
    runs: Schedule,
    event_source: EventSource | None = None,
) -> int:
    """Append the scheduled runs missing from the serving dataset and return the number of rows added."""
    source = event_source or StoredEvents(config.output)
    since = run_clock(runs.first).as_of - runs.every
    feeds = {name: source.read(spark, name, since) for name in PLAYER_FEEDS}
    replayed = replay_runs(
        feeds, read_catalog(spark, config.warehouse), runs, config.top_k
    )
    return append_missing(
        replayed,
        config.output,
        ENRICHED_ACTIVITY,
        ["event_ts"],
        among=F.col("day") >= since.date(),
    )


def reconcile(
    events: Mapping[str, DataFrame], period: timedelta = MERGE_PERIOD
) -> DataFrame:
    """Compare exact batch counts with speed layer counts (without a top-k limit) per feed, game and day."""
    times_counted = F.greatest(F.col("last_run") - F.col("first_run") + 1, F.lit(0))
    return (
        with_run_slots(events, period)
        .groupBy("dataset", "appid", "day")
        .agg(
            F.count("*").alias("batch_count"),
            F.sum(times_counted).alias("speed_count"),
            F.count_if(times_counted == 0).alias("n_never"),
            F.count_if(times_counted > 1).alias("n_several"),
        )
        .withColumn("drift", F.col("speed_count") - F.col("batch_count"))
    )
