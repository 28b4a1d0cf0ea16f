"""Predefined streaming queries over a directory of tables.

Each query processes all available input, writes to a scratch directory and returns the job's output table.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playtide.config import scratch_config
from playtide.streaming.launch import (
    ARRIVAL_ORDERED_STREAMS,
    build_publisher,
    start_stream,
    read_stream_output,
)
from playtide.streaming.runner import await_queries


def _run_to_completion(
    spark: SparkSession, data_dir: str, stream_name: str
) -> DataFrame:
    config = scratch_config(spark, data_dir)
    if stream_name in ARRIVAL_ORDERED_STREAMS:
        # A static table's files may not be in arrival order, so process them in a single micro-batch.
        config = replace(config, max_files_per_batch=None)
    await_queries(start_stream(spark, config, stream_name))
    if stream_name == "published":
        build_publisher(spark, config).flush()
    return read_stream_output(spark, config, stream_name)


def stream_windowed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per game and feed in five-minute tumbling windows."""
    return _run_to_completion(spark, data_dir, "windows")


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per game in 15-minute windows sliding every 5 minutes, with one column per feed."""
    return _run_to_completion(spark, data_dir, "sliding")


def stream_activity_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute counts published one minute after each window ends, excluding later arrivals."""
    return _run_to_completion(spark, data_dir, "published").drop("window_end")


def stream_enriched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's most active games, enriched with the catalog as of the window end."""
    return _run_to_completion(spark, data_dir, "enriched")


def stream_forum_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate forum documents, keeping the first delivery of each."""
    return _run_to_completion(spark, data_dir, "documents")


def stream_forum_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize forum events by user."""
    return _run_to_completion(spark, data_dir, "sessions")


def stream_reports_after_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forum report to its game's server failures in the preceding five minutes."""
    return _run_to_completion(spark, data_dir, "reports")


def stream_server_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and running totals for each server."""
    return _run_to_completion(spark, data_dir, "status")


def stream_degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per run of three or more consecutive degraded readings."""
    return _run_to_completion(spark, data_dir, "alerts")


def stream_current_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre KPIs from each game's latest fact."""
    return _run_to_completion(spark, data_dir, "kpis")
