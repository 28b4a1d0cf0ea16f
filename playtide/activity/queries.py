"""Predefined activity queries over a directory of tables. Any output is written to a scratch folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.activity import (
    export,
    indices,
    merge,
    profiles,
    rankings,
    replay,
    serving,
)
from playtide.config import scratch_config
from playtide.functions.time import DAY, Schedule, midnight, run_clock
from playtide.ingest.streams import run_ingest
from playtide.period import NOW, START, TODAY
from playtide.plans.catalog import read_catalog
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.schemas import ENRICHED_ACTIVITY, FACTS, FEED_NAMES, GAME_EVENTS, GAMES
from playtide.session import scratch_folder
from playtide.sources.daily import read_batch, read_daily
from playtide.sources.events import RawEvents, read_feed, read_feeds
from playtide.sources.tables import read_tables

MERGE_RUNS = Schedule(START + replay.MERGE_PERIOD, NOW, replay.MERGE_PERIOD)


def run_activity_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Run the merge once over the raw feeds and return the rows written to the serving dataset."""
    config = scratch_config(spark, data_dir)
    clock = run_clock(as_of)
    merge.run_activity_merge(spark, config, as_of, RawEvents(data_dir))
    return read_batch(
        spark, config.output, ENRICHED_ACTIVITY, clock.today, clock.label
    ).drop("feeds_down")


def activity_merge_replay(
    spark: SparkSession, data_dir: str, runs: Schedule = MERGE_RUNS
) -> DataFrame:
    """Backfill the serving dataset with every scheduled merge run and return it."""
    config = scratch_config(spark, data_dir)
    replay.backfill_runs(spark, config, runs, RawEvents(data_dir))
    return read_daily(spark, config.output, ENRICHED_ACTIVITY).select(
        F.col("event_ts").alias("run_ts"),
        "appid",
        *merge.SERVED_COUNTERS.values(),
        "nombre_juego",
        "genero",
    )


def speed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between five-minute lookback counts and complete batch counts."""
    return replay.reconcile(read_feeds(spark, data_dir, PLAYER_FEEDS))


def serving_view_totals(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the batch view as of yesterday, apply the nightly update, and return batch and speed layer totals."""
    events = read_feeds(spark, data_dir, PLAYER_FEEDS)
    view = serving.ensure_batch_view(spark, scratch_folder(spark))
    for cutoff in (midnight(today) - DAY, midnight(today)):
        serving.update_batch_view(view, events, cutoff)
    return serving.serve_totals(view, events)


def export_bulk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk export of all game events and return its documents."""
    root = scratch_folder(spark)
    export.export_events(
        read_feed(spark, data_dir, GAME_EVENTS), read_catalog(spark, data_dir), root
    )
    return export.read_exported_documents(spark, root)


def export_search_indices(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Ingest the four feeds, run one merge, export all five datasets as daily indices and return the documents."""
    config = scratch_config(spark, data_dir)
    target = scratch_folder(spark)
    run_ingest(spark, config, FEED_NAMES)
    storage.make_folder(spark, f"{config.output}/{ENRICHED_ACTIVITY}")
    merge.run_activity_merge(spark, config, as_of)
    indices.export_indices(spark, config.output, target, compression="gzip")
    return indices.read_exported_indices(spark, target)


def genre_activity_with_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return KPIs per genre with activity counts for the last 15 minutes."""
    events = read_feeds(
        spark, data_dir, PLAYER_FEEDS, since=run_clock(as_of, minutes=15).window_start
    )
    return profiles.genre_activity(
        events, read_catalog(spark, data_dir), as_of, minutes=15
    )


def game_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per game across all four feeds, with catalog attributes."""
    return profiles.game_daily_profile(
        read_feeds(spark, data_dir), read_catalog(spark, data_dir)
    )


def uncatalogued_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that have events but no complete catalog match, with the reason."""
    return profiles.find_uncatalogued_games(
        read_feeds(spark, data_dir), read_catalog(spark, data_dir)
    )


def purchase_value_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchase totals per game, using prices as of event time."""
    events = read_feed(spark, data_dir, GAME_EVENTS)
    return profiles.compute_purchase_values(
        events, *read_tables(spark, data_dir, GAMES, FACTS)
    )


def top_games_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active games per day and genre."""
    return rankings.top_games_per_genre(
        read_feeds(spark, data_dir, PLAYER_FEEDS), read_catalog(spark, data_dir)
    )


def trending_games(
    spark: SparkSession, data_dir: str, since: datetime = START + DAY
) -> DataFrame:
    """Return the ten games per hour whose event count most exceeds their trailing 24-hour average."""
    return rankings.trending_games(read_feeds(spark, data_dir, PLAYER_FEEDS), since)


def approx_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 games per feed and day for top-terms panels. Estimates would suffice, but counts are exact."""
    top_games = rankings.top_games_per_feed(read_feeds(spark, data_dir, PLAYER_FEEDS))
    return top_games.withColumnRenamed("n_events", "approx_events")
