"""Drill-downs for the game event panel: activity by country and distinct player IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.numbers import sum_where
from playtide.operators.frames import union_with_label
from playtide.plans.feeds import GAME_ACTIONS

# HyperLogLog sketches of 2^14 registers: at most about 16 KB each, with a standard error under 1%.
SKETCH_BITS = 14


def activity_by_country(game_events: DataFrame) -> DataFrame:
    """Compute event counts by type, distinct IPs, top game and share of daily events per day and country.

    Country names are trimmed and lowercased. Grouping sets count events by type, game and IP address in a single
    pass; each metric then aggregates the rows of its own grouping set.
    """
    group_cols = ["day", "pais"]
    dimensions = ["evento", "appid", "ip_origen"]
    counts = (
        game_events.withColumn("pais", F.nullif(F.lower(F.trim("pais")), F.lit("")))
        .groupingSets(
            [[*group_cols, dimension] for dimension in dimensions],
            *group_cols,
            *dimensions,
        )
        .agg(F.count("*").alias("n"), (F.grouping("evento") == 0).alias("by_kind"))
    )
    type_conditions = {
        f"n_{action}": F.col("evento") == action for action in GAME_ACTIONS
    }
    type_conditions["n_other"] = F.col("by_kind") & ~F.col("evento").isin(
        *GAME_ACTIONS
    ).eqNullSafe(True)
    country_metrics = counts.groupBy(*group_cols).agg(
        *[
            sum_where(condition, "n").alias(name)
            for name, condition in type_conditions.items()
        ],
        F.count("ip_origen").alias("n_addresses"),
        F.min(F.when(F.isnotnull("appid"), F.struct(-F.col("n"), "appid")))[
            "appid"
        ].alias("top_appid"),
        sum_where(F.col("by_kind"), "n").alias("n_events"),
    )
    share = F.col("n_events") / F.sum("n_events").over(Window.partitionBy("day"))
    return country_metrics.withColumn("share", share).drop("n_events")


def unique_visitors(game_events: DataFrame) -> DataFrame:
    """Estimate distinct IP addresses per game and day, per game and per day.

    Events are aggregated once into a sketch per game and day; the two rollups are unions of those sketches.
    """
    sketches = (
        game_events.filter(F.isnotnull("appid") & (F.col("ip_origen") != ""))
        .groupBy("appid", "day")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("ip_origen", SKETCH_BITS).alias("addresses"),
        )
    )
    rollup_aggs = F.sum("n_events").alias("n_events"), F.hll_union_agg(
        "addresses"
    ).alias("addresses")
    rollups = {
        level: sketches.groupBy(key).agg(*rollup_aggs)
        for level, key in (("game", "appid"), ("day", "day"))
    }
    return union_with_label({"game_day": sketches, **rollups}, label="level").select(
        "level",
        "appid",
        "day",
        "n_events",
        F.hll_sketch_estimate("addresses").alias("approx_addresses"),
    )
