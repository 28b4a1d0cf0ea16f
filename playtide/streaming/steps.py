"""Individual streaming steps, each run to completion over its full input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtide.plans.catalog import read_catalog
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.session import scratch_folder
from playtide.sources.events import read_feeds, stream_feeds
from playtide.streaming import final_windows, windows
from playtide.streaming.runner import create_temp_run, await_queries


def windowed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per game and feed in five-minute windows, as a batch query."""
    return windows.windowed_activity(
        windows.select_game_mentions(read_feeds(spark, data_dir, PLAYER_FEEDS))
    ).drop("day")


def _build_publisher(spark: SparkSession) -> final_windows.DeadlinePublisher:
    return final_windows.build_activity_publisher(
        spark, scratch_folder(spark), create_temp_run(spark)
    )


def _run_to_completion(
    publisher: final_windows.DeadlinePublisher, data_dir: str
) -> None:
    await_queries(publisher.start(stream_feeds(publisher.spark, data_dir)))
    publisher.flush()


def activity_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in five-minute windows, allowing arrivals up to one minute after the window end."""
    publisher = _build_publisher(spark)
    _run_to_completion(publisher, data_dir)
    return publisher.published().drop("day", "batch_id")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active games in each published window, enriched with the current catalog."""
    publisher = final_windows.with_catalog_enrichment(
        _build_publisher(spark), partial(read_catalog, spark, data_dir)
    )
    _run_to_completion(publisher, data_dir)
    return final_windows.closed_enriched_windows(spark, publisher.root).drop(
        "day", "batch_id"
    )
