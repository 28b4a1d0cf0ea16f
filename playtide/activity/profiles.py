"""Reports combining event feeds with warehouse data. Events are aggregated before the catalog join."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.activity.merge import (
    FEED_COUNTERS,
    filter_recent_events,
    feed_count_columns,
)
from playtide.functions.numbers import sum_where
from playtide.functions.time import utc_day
from playtide.kpi.summary import kpi_by_genre
from playtide.operators.frames import union_with_label, union_sources
from playtide.operators.timeline import running_max
from playtide.plans.catalog import Catalog, game_facts
from playtide.plans.feeds import (
    ONLINE,
    PURCHASE,
    QUANTITY_RANGE,
    server_state,
    valid_cpu,
)
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS, SENSOR_READINGS, SERVER_LOGS
from playtide.session import materialize

ALL_COUNTERS = FEED_COUNTERS | {
    SERVER_LOGS: "log_records",
    SENSOR_READINGS: "sensor_readings",
}


def genre_activity(
    events: Mapping[str, DataFrame],
    catalog: Catalog,
    as_of: datetime,
    minutes: int = 15,
) -> DataFrame:
    """Return KPIs per genre with counts of recent events and active games. Counts are 0 for inactive genres."""
    recent = filter_recent_events(
        union_with_label(events, "appid", "event_ts"), as_of, minutes
    )
    activity_cols = [*FEED_COUNTERS.values(), "active_games"]
    activity = (
        recent.groupBy("appid")
        .agg(*feed_count_columns(FEED_COUNTERS))
        .join(catalog.current("genero"), "appid")
        .groupBy("genero")
        .agg(
            *[F.sum(name).alias(name) for name in FEED_COUNTERS.values()],
            F.count("*").alias("active_games"),
        )
    )
    kpis = kpi_by_genre(catalog.facts, catalog.genres).withColumnRenamed(
        "categoria", "genero"
    )
    return (
        kpis.filter(F.isnotnull("genero"))
        .join(activity, "genero", "left")
        .fillna(0, activity_cols)
        .select(
            "genero",
            "total_juegos",
            "precio_promedio",
            "pct_pos_promedio",
            *activity_cols,
        )
    )


def game_daily_profile(events: Mapping[str, DataFrame], catalog: Catalog) -> DataFrame:
    """Return one row per game and day across all four feeds, which are unioned and aggregated once, not joined."""
    is_purchase = (F.col("evento") == PURCHASE) & (F.col("cantidad") > 0)
    metric_cols = {
        GAME_EVENTS: F.when(is_purchase, F.col("cantidad")).alias("units"),
        FORUM_EVENTS: F.col("usuario_id"),
        SERVER_LOGS: server_state().eqNullSafe(ONLINE).cast("int").alias("online"),
        SENSOR_READINGS: valid_cpu().alias("cpu"),
    }
    return (
        union_with_label(
            {
                name: events[name].select("appid", "day", metric)
                for name, metric in metric_cols.items()
            }
        )
        .filter(F.isnotnull("appid"))
        .groupBy("appid", "day")
        .agg(
            *feed_count_columns(ALL_COUNTERS),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units_bought"),
            F.count_distinct("usuario_id").alias("forum_users"),
            F.avg("online").alias("log_online_share"),
            F.avg("cpu").alias("avg_cpu"),
        )
        .join(catalog.current("nombre_juego", "genero"), "appid", "left")
    )


def find_uncatalogued_games(
    events: Mapping[str, DataFrame], catalog: Catalog
) -> DataFrame:
    """Return games in the feeds that have no complete catalog match, with the reason and their event counts."""
    genres = catalog.genres.select("genero_key", F.lit(True).alias("known"))
    games_with_facts = (
        catalog.facts.join(genres, "genero_key", "left")
        .groupBy("juego_key")
        .agg(F.bool_or(F.isnotnull("known")).alias("has_genre"))
    )
    catalog_games = (
        catalog.games.join(games_with_facts, "juego_key", "left")
        .groupBy("appid")
        .agg(F.bool_or("has_genre").alias("has_genre"), F.lit(True).alias("listed"))
    )
    reason = (
        F.when(F.isnull("listed"), "no_game")
        .when(F.isnull("has_genre"), "no_fact")
        .when(~F.col("has_genre"), "no_genre")
    )
    return (
        union_with_label(events, "appid", "event_ts")
        .groupBy("appid")
        .agg(
            *feed_count_columns(ALL_COUNTERS),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .join(catalog_games, "appid", "left")
        .select(
            "appid",
            reason.alias("reason"),
            *ALL_COUNTERS.values(),
            "first_ts",
            "last_ts",
        )
        .filter(F.isnotnull("appid") & F.isnotnull("reason"))
    )


def compute_purchase_values(
    game_events: DataFrame, games: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute daily purchase totals per game, using the latest price loaded at or before each purchase.

    This as-of join unions purchases and price loads into one timeline per game and forward-fills the price.
    """
    is_purchase = (
        (F.col("evento") == PURCHASE)
        & F.col("cantidad").between(*QUANTITY_RANGE)
        & F.isnotnull("appid")
    )
    purchases = game_events.filter(is_purchase).select("appid", "event_ts", "cantidad")
    price_history = game_facts(games, facts).select(
        "appid", F.col("load_ts").alias("event_ts"), "fact_id", "price"
    )
    price_load = F.when(
        F.count("fact_id") > 0,
        F.struct("event_ts", F.max_by("price", "fact_id").alias("price")),
    )
    timeline = materialize(
        union_sources([purchases, price_history])
        .groupBy("appid", "event_ts")
        .agg(
            F.count("cantidad").alias("n_purchases"),
            F.sum("cantidad").alias("units"),
            price_load.alias("load"),
        )
    )
    price = F.col("load.price")
    return (
        running_max(timeline, ["appid"], "event_ts", ["load"])
        .filter(F.col("n_purchases") > 0)
        .groupBy("appid", utc_day("event_ts").alias("day"))
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            F.sum("units").alias("units"),
            sum_where(price.isNull(), "n_purchases").alias("n_unpriced"),
            sum_where(price.isNotNull(), F.col("units") * price)
            .cast("decimal(28,2)")
            .alias("total_value"),
        )
    )
