"""Merge recent event counts per game from two feeds and enrich them with catalog attributes."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.config import Config
from playtide.functions import ColumnOrName
from playtide.functions.numbers import decimal_to_double, sum_where
from playtide.functions.time import RunClock, run_clock
from playtide.operators.frames import union_with_label, union_sources
from playtide.operators.joins import broadcast_if_small
from playtide.operators.ranking import top_k
from playtide.plans.catalog import Catalog, read_catalog
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.schemas import ENRICHED_ACTIVITY, FORUM_EVENTS, GAME_EVENTS
from playtide.session import materialize
from playtide.sinks.daily import AppendCounts, append_tolerant
from playtide.sources.daily import read_batch
from playtide.sources.events import EventSource, StoredEvents, read_available

# Columns of the serving dataset: one event count per feed, plus the catalog attributes.
SERVED_COUNTERS = {
    GAME_EVENTS: "eventos_mysql_ultimos_min",
    FORUM_EVENTS: "eventos_foro_ultimos_min",
}
SERVED_ATTRIBUTES = (
    "nombre_juego",
    "genero",
    "price",
    "metacritic_score",
    "pct_pos_total",
)
_SERVED_FACT_COLUMNS = (
    "fact_id",
    "juego_key",
    "genero_key",
    "price",
    "metacritic_score",
    "pct_pos_total",
)

# Column names used for the same counts in reports.
FEED_COUNTERS = {GAME_EVENTS: "game_events", FORUM_EVENTS: "forum_events"}


def filter_recent_events(df: DataFrame, as_of: datetime, minutes: int = 5) -> DataFrame:
    """Keep events at or after `as_of` minus `minutes`, with no upper bound. Earlier day partitions are pruned."""
    window_start = run_clock(as_of, minutes).window_start
    recent_days = (
        df.filter(F.col("day") >= window_start.date()) if "day" in df.columns else df
    )
    return recent_days.filter(F.col("event_ts") >= window_start)


def count_by_key(
    events: Mapping[str, DataFrame], *group_cols: ColumnOrName, key: str = "appid"
) -> DataFrame:
    """Return `n_events` per `dataset`, `group_cols` and non-null `key`. Counts rows, not quantities."""
    return (
        union_with_label(events)
        .filter(F.isnotnull(key))
        .groupBy("dataset", *group_cols, key)
        .agg(F.count("*").alias("n_events"))
    )


def top_keys_per_source(
    counts: DataFrame, k: int | None = 100, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` appids by event count per dataset and group, or all if `k` is None. Lower appids win ties."""
    if k is None:
        return counts
    return top_k(
        counts, [*group_cols, "dataset"], [F.desc("n_events"), "appid"], k
    ).drop("place")


def feed_count_columns(aliases: Mapping[str, str]) -> list[Column]:
    """Build one row-count aggregate per dataset for unioned events, named according to `aliases`."""
    return [
        F.count_if(F.col("dataset") == dataset).alias(name)
        for dataset, name in aliases.items()
    ]


def merge_source_counts(
    counts: DataFrame,
    aliases: Mapping[str, str] = SERVED_COUNTERS,
    keys: Sequence[str] = ("appid",),
) -> DataFrame:
    """Pivot counts to one row per key and one column per dataset, filling missing counts with 0."""
    sums = [
        sum_where(F.col("dataset") == dataset, "n_events").alias(name)
        for dataset, name in aliases.items()
    ]
    return counts.groupBy(*keys).agg(*sums)


def restrict_to_active(catalog: Catalog, activity: DataFrame) -> Catalog:
    """Filter games and facts to the appids in `activity`. Small key sets are broadcast to filter during the scan.

    `activity` is evaluated more than once, so materialize it if it is expensive to compute.
    """
    games = catalog.games.join(
        broadcast_if_small(activity.select("appid")), "appid", "left_semi"
    )
    facts = catalog.facts.join(
        broadcast_if_small(games.select("juego_key")), "juego_key", "left_semi"
    )
    return Catalog(games, facts, catalog.genres)


def enrich_activity(activity: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join catalog attributes onto activity counts; unmatched games get null attributes."""
    return activity.join(
        restrict_to_active(catalog, activity).current(*SERVED_ATTRIBUTES),
        "appid",
        "left",
    )


def activity_documents(
    enriched: DataFrame, as_of: datetime, minutes: int = 5
) -> DataFrame:
    """Build the serving rows for one run: event counts, window length, run timestamp and catalog attributes."""
    return enriched.withColumn("price", decimal_to_double("price")).select(
        "appid",
        *SERVED_COUNTERS.values(),
        F.lit(minutes).alias("ventana_minutos"),
        F.lit(run_clock(as_of).as_of).alias("event_ts"),
        *SERVED_ATTRIBUTES,
    )


def run_activity_merge(
    spark: SparkSession,
    config: Config,
    as_of: datetime | None = None,
    event_source: EventSource | None = None,
    rejection_reason: Column | None = None,
) -> AppendCounts:
    """Run the merge once and append the result to the serving dataset. Idempotent for a given `as_of`.

    An unreadable feed is treated as empty and listed in `feeds_down` to distinguish an outage from inactivity.

    Args:
        event_source: Source of the feeds. Defaults to the datasets stored by ingestion.
        rejection_reason: Expression giving the reason to quarantine a row. By default, only null appids are rejected.
    """
    clock = run_clock(as_of, config.window_minutes)
    if existing_count := _count_rows_from_other_jobs(spark, config.output, clock):
        return AppendCounts(existing_count, 0)
    source = event_source or StoredEvents(config.output)

    def compute_top_counts(feed: str) -> DataFrame:
        recent = filter_recent_events(
            source.read(spark, feed, clock.window_start),
            clock.as_of,
            config.window_minutes,
        )
        return materialize(
            top_keys_per_source(count_by_key({feed: recent}), config.top_k)
        )

    counts, failed_feeds = read_available(
        spark,
        PLAYER_FEEDS,
        compute_top_counts,
        "dataset string, appid bigint, n_events bigint",
    )
    activity = merge_source_counts(union_sources(counts.values()))
    enriched = enrich_activity(
        activity, read_catalog(spark, config.warehouse, _SERVED_FACT_COLUMNS)
    )
    documents = activity_documents(enriched, clock.as_of, config.window_minutes)
    output_df = materialize(
        documents.withColumn(
            "feeds_down", F.lit(",".join(failed_feeds) or None).cast("string")
        )
    )
    if rejection_reason is None:
        rejection_reason = F.when(F.isnull("appid"), "no_appid")
    return append_tolerant(
        output_df, config.output, ENRICHED_ACTIVITY, rejection_reason, clock.as_of
    )


def _count_rows_from_other_jobs(spark: SparkSession, root: str, clock: RunClock) -> int:
    """Count this run's rows in backfill or compaction partitions, which a retry would not overwrite.

    A run is identified by its timestamp, stored in every row. The merge's own partitions are named after their runs.
    """
    batch_ids = storage.partition_values(
        spark, f"{root}/{ENRICHED_ACTIVITY}/day={clock.today}", "batch_id"
    )
    other_batches = [
        read_batch(spark, root, ENRICHED_ACTIVITY, clock.today, b)
        for b in batch_ids
        if not b[0].isdigit()
    ]
    return (
        union_sources(other_batches).filter(F.col("event_ts") == clock.as_of).count()
        if other_batches
        else 0
    )
