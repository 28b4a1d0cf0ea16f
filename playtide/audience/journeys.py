"""User journey analytics: purchase funnel, forum cohort retention and game-to-game transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions import with_pushdown_barrier
from playtide.functions.time import seconds_between
from playtide.operators.frames import union_sources
from playtide.operators.graph import page_rank
from playtide.operators.joins import lookup_join, salt_hot_keys
from playtide.operators.ranking import deduplicate_by_key
from playtide.operators.timeline import with_previous
from playtide.session import materialize

# Funnel steps in order, mapping the event that completes each step to its count column.
FUNNEL = {
    "compra": "n_bought",
    "descarga": "n_downloaded",
    "jugada": "n_played",
    "review": "n_reviewed",
}


def purchase_funnel(game_events: DataFrame) -> DataFrame:
    """Count the buyers of each game who go on to download, play and review it, in strict time order.

    Players are identified by IP address. Each step takes the minimum timestamp after the previous step, so a
    hot address can be spread across tasks and its events never need sorting.
    """
    keys = ["appid", "ip_origen"]
    events = game_events.filter(F.isnotnull("appid") & (F.col("ip_origen") != ""))
    event_ts = with_pushdown_barrier("event_ts").alias("event_ts")
    first, *rest = (
        events.filter(F.col("evento") == action).select(*keys, "id", event_ts)
        for action in FUNNEL
    )
    step_dfs = [
        first.groupBy(*keys).agg(
            F.min("event_ts").alias("bought_ts"), F.min("event_ts").alias("step_ts")
        )
    ]
    salt = salt_hot_keys(events, keys, by=["id"])
    for step in rest:
        candidates = lookup_join(step, step_dfs[-1], keys, "inner", salt).filter(
            F.col("event_ts") > F.col("step_ts")
        )
        step_dfs.append(
            candidates.groupBy(*keys, "bought_ts").agg(
                F.min("event_ts").alias("step_ts")
            )
        )
    steps = union_sources(
        df.withColumn("step", F.lit(action)) for action, df in zip(FUNNEL, step_dfs)
    )
    seconds_to_play = F.when(
        F.col("step") == "jugada", seconds_between("bought_ts", "step_ts")
    )
    return steps.groupBy("appid").agg(
        *[
            F.count_if(F.col("step") == action).alias(count_col)
            for action, count_col in FUNNEL.items()
        ],
        F.avg(seconds_to_play).alias("avg_seconds_to_play"),
    )


def cohort_retention(forum_events: DataFrame) -> DataFrame:
    """Compute day-N retention for each daily cohort of new forum users."""
    active_days = (
        forum_events.filter(F.isnotnull("usuario_id"))
        .select("usuario_id", "day")
        .distinct()
    )
    # Every user is active on day 0, so a cohort's maximum active count equals its size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_day"))
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("usuario_id"))
        )
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since"))
        .agg(F.count("*").alias("n_active"))
        .select(
            "cohort_day", "days_since", cohort_size.alias("cohort_size"), "n_active"
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def attention_rank(forum_events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over users' game-to-game transitions. Requires the raw feed's `object_id` column."""
    raw_events = forum_events.select(
        "object_id", "arrival_ts", "usuario_id", "appid", "event_ts"
    )
    deduplicated = deduplicate_by_key(
        raw_events, ["object_id"], "arrival_ts", lowest=True
    )
    visits = deduplicated.dropna(subset=["usuario_id", "appid"])
    transitions = materialize(
        with_previous(visits, ["usuario_id"], ["event_ts", "object_id"], ["appid"])
        .groupBy(
            F.nullif("previous.appid", "appid").alias("source"),
            F.col("appid").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    edges = transitions.filter(F.isnotnull("source"))
    in_weight = F.when(F.isnotnull("source"), F.col("weight"))
    weights = [
        transitions.select(F.col("target").alias("node"), in_weight.alias("moves_in")),
        edges.select(F.col("source").alias("node"), F.col("weight").alias("moves_out")),
    ]
    games = (
        union_sources(weights)
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in ("moves_in", "moves_out")])
    )
    ranked = games.fillna(0).join(
        page_rank(games.select("node"), edges, iterations), "node"
    )
    return ranked.withColumnRenamed("node", "appid")
