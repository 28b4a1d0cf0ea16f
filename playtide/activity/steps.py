"""Run individual steps of the activity merge over full tables to inspect their output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.activity import merge
from playtide.functions import numbers, time
from playtide.operators.frames import union_with_label
from playtide.period import NOW
from playtide.plans import catalog
from playtide.plans.catalog import read_catalog
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.schemas import ENRICHED_ACTIVITY, FACTS
from playtide.session import materialize
from playtide.sinks import documents
from playtide.sources.events import read_feeds
from playtide.sources.tables import read_table


def run_clock(spark: SparkSession, data_dir: str, as_of: datetime = NOW) -> DataFrame:
    """Count each feed's events on the run date and in the lookback window."""
    clock = time.run_clock(as_of)
    return (
        union_with_label(read_feeds(spark, data_dir, PLAYER_FEEDS), "event_ts", "day")
        .groupBy("dataset")
        .agg(
            F.lit(clock.label).alias("run"),
            F.count_if(F.col("day") == clock.today).alias("n_today"),
            F.count_if(F.col("event_ts") >= clock.window_start).alias("n_in_window"),
        )
    )


def recent_events(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return the game and forum events in the run's lookback window."""
    events = read_feeds(
        spark, data_dir, PLAYER_FEEDS, since=time.run_clock(as_of).window_start
    )
    return merge.filter_recent_events(
        union_with_label(events, "appid", "event_ts"), as_of
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events per feed and game."""
    return merge.count_by_key(read_feeds(spark, data_dir, PLAYER_FEEDS))


def top_keys_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 games per feed by all-time event count."""
    return merge.top_keys_per_source(count_by_key(spark, data_dir))


def merge_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per game, pivoted to one column per feed."""
    return merge.merge_source_counts(count_by_key(spark, data_dir), merge.FEED_COUNTERS)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving attributes of every fact with a matching game and genre."""
    return catalog.build_catalog(*read_catalog(spark, data_dir)).select(
        "appid", "fact_id", *merge.SERVED_ATTRIBUTES
    )


def deduplicate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog, keeping the latest fact per game."""
    return read_catalog(spark, data_dir).current("fact_id", *merge.SERVED_ATTRIBUTES)


def restrict_to_active(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return the catalog rows for games with recent events."""
    recent = materialize(recent_events(spark, data_dir, as_of))
    active_catalog = merge.restrict_to_active(read_catalog(spark, data_dir), recent)
    return catalog.build_catalog(*active_catalog).select(
        "appid", "fact_id", *merge.SERVED_ATTRIBUTES
    )


def enrich_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's event counts for both feeds, with catalog attributes where available."""
    return merge.enrich_activity(
        materialize(merge_source_counts(spark, data_dir)), read_catalog(spark, data_dir)
    )


def decimal_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's price converted to a double, as in the serving dataset."""
    return read_table(spark, data_dir, FACTS).select(
        "fact_id", numbers.decimal_to_double("price").alias("price")
    )


def activity_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Build the serving rows for one run without a top-k limit."""
    events = read_feeds(
        spark, data_dir, PLAYER_FEEDS, since=time.run_clock(as_of).window_start
    )
    recent = {
        name: merge.filter_recent_events(df, as_of) for name, df in events.items()
    }
    activity = materialize(merge.merge_source_counts(merge.count_by_key(recent)))
    return merge.activity_documents(
        merge.enrich_activity(activity, read_catalog(spark, data_dir)), as_of
    )


def to_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Serialize the `activity_documents` rows as JSON documents with their daily index name."""
    activity = activity_documents(spark, data_dir, as_of)
    serialized = documents.to_documents(
        activity, ENRICHED_ACTIVITY, *activity.drop("event_ts").columns
    )
    return serialized.select("appid", "indice", "document")
