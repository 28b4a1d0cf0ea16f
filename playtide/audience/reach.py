"""Approximate distinct forum user counts using mergeable sketches, whose size is bounded at any cardinality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.plans.catalog import Catalog
from playtide.session import materialize_with_aggregate
from playtide.sinks.tables import Table

USER_SKETCHES = "forum_user_sketches"
SKETCH_SCHEMA = "appid bigint, n_events bigint, users binary, day date"

# Sketches with 2^14 entries have a standard error under 1% and are nearly exact at low cardinality.
SKETCH_BITS = 14


def store_user_sketches(forum_events: DataFrame, root: str) -> Table:
    """Write one HLL user sketch per game and day, fully overwriting the partitions for days in `forum_events`."""
    table = Table(
        forum_events.sparkSession, f"{root}/{USER_SKETCHES}", SKETCH_SCHEMA, "day"
    )
    table.overwrite(
        forum_events.filter(F.isnotnull("appid") & F.isnotnull("usuario_id"))
        .groupBy("appid", "day")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("usuario_id", SKETCH_BITS).alias("users"),
        )
        .hint("rebalance", "day")
    )
    return table


def estimate_rolling_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each game's distinct users per day and over the trailing `days`, using only the sketches."""
    rolling_window = (
        Window.partitionBy("appid")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "appid",
        "day",
        "n_events",
        F.hll_sketch_estimate("users").alias("approx_users_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(rolling_window)).alias(
            f"approx_users_{days}d"
        ),
    )


def estimate_genre_overlap(forum_events: DataFrame, catalog: Catalog) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres that have users.

    Users are aggregated into one theta sketch per genre, so the pairwise comparison needs no user-level rows.
    """
    sketches, n_genres = materialize_with_aggregate(
        forum_events.filter(F.isnotnull("usuario_id"))
        .groupBy("appid")
        .agg(F.theta_sketch_agg("usuario_id", SKETCH_BITS).alias("users"))
        .join(catalog.current("genero").filter(F.isnotnull("genero")), "appid")
        .groupBy("genero")
        .agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
        .withColumn("place", F.row_number().over(Window.orderBy("genero"))),
        F.count("*"),
    )
    left, right = (
        sketches.toDF(*[f"{name}_{suffix}" for name in sketches.columns])
        for suffix in "ab"
    )
    right_index = F.explode(F.sequence(F.col("place_a") + 1, F.lit(n_genres)))
    union = F.theta_sketch_estimate(F.theta_union("users_a", "users_b", SKETCH_BITS))
    overlap = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return (
        left.filter(F.col("place_a") < n_genres)
        .withColumn("place_b", right_index)
        .join(right, "place_b")
        .select(
            "genero_a",
            "genero_b",
            union.alias("approx_union"),
            F.least(overlap, union).alias("approx_shared"),
        )
    )
