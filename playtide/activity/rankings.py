"""Game leaderboards. Events are aggregated to counts first, and each task emits only its local top-k rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.activity.merge import count_by_key
from playtide.functions.time import HOUR, slot_start, time_slot
from playtide.operators.frames import union_with_label
from playtide.operators.joins import join_null_safe
from playtide.operators.ranking import top_k
from playtide.plans.catalog import Catalog


def _top_games_per_group(counts: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Return the top `k` appids by `n_events` per group, with `n_total` summed over the entire group."""
    totals = counts.groupBy(*group_cols).agg(F.sum("n_events").alias("n_total"))
    return join_null_safe(
        top_k(counts, group_cols, [F.desc("n_events"), "appid"], k), totals, group_cols
    )


def top_games_per_feed(events: Mapping[str, DataFrame], k: int = 100) -> DataFrame:
    """Return the top `k` games by event count per feed and day.

    The counts are exact. After partial aggregation they cost little more than a frequent-items sketch, which
    could return fewer than `k` games on a day with uniformly low activity.
    """
    top_games = _top_games_per_group(count_by_key(events, "day"), ["dataset", "day"], k)
    return top_games.select("dataset", "day", "place", "appid", "n_events", "n_total")


def top_games_per_genre(
    events: Mapping[str, DataFrame], catalog: Catalog, k: int = 10
) -> DataFrame:
    """Return the top `k` games by event count per genre and day, with their share of the genre's events."""
    counts = (
        union_with_label(events, "day", "appid")
        .groupBy("day", "appid")
        .agg(F.count("*").alias("n_events"))
    )
    enriched = counts.join(
        catalog.current("genero", "nombre_juego").filter(F.isnotnull("genero")), "appid"
    )
    share = (F.col("n_events") / F.col("n_total")).alias("share")
    top_games = _top_games_per_group(enriched, ["day", "genero"], k)
    return top_games.select(
        "day", "genero", "place", "appid", "nombre_juego", "n_events", share
    )


def trending_games(
    events: Mapping[str, DataFrame], since: datetime, k: int = 10, hours: int = 24
) -> DataFrame:
    """For each hour from `since`, return the `k` games furthest above their hourly average over the prior `hours`."""
    hourly_counts = (
        union_with_label(events, "appid", time_slot("event_ts", HOUR).alias("hour"))
        .filter(F.isnotnull("appid"))
        .groupBy("appid", "hour")
        .agg(F.count("*").alias("n_events"))
    )
    trailing_window = (
        Window.partitionBy("appid").orderBy("hour").rangeBetween(-hours, -1)
    )
    # Scale the excess by `hours` to rank on integers, which keeps ties exact.
    scaled_excess = F.col("n_events") * hours - F.col("prior_events")
    trending = (
        hourly_counts.withColumn(
            "prior_events",
            F.coalesce(F.sum("n_events").over(trailing_window), F.lit(0)),
        )
        .withColumn("hour_start", slot_start("hour", HOUR))
        .filter((F.col("hour_start") >= since) & (scaled_excess > 0))
    )
    return top_k(trending, ["hour_start"], [scaled_excess.desc(), "appid"], k).select(
        "hour_start",
        "place",
        "appid",
        "n_events",
        "prior_events",
        (scaled_excess / hours).alias("excess"),
    )
