"""Predefined dashboard queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from playtide.config import scratch_config
from playtide.dashboard import panels, visitors
from playtide.schemas import GAME_EVENTS, SENSOR_READINGS
from playtide.session import materialize
from playtide.sources.events import RawEvents, read_feed, read_feeds


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all hourly series of the main dashboard to a scratch directory and return them."""
    table = panels.refresh_dashboard(
        spark, scratch_config(spark, data_dir), events=RawEvents(data_dir)
    )
    return table.read().drop("day")


def source_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's events by hour and category."""
    return panels.source_panels(
        materialize(panels.category_counts(read_feeds(spark, data_dir)))
    )


def system_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of log records and of sensor readings that report a server online."""
    return panels.system_health(panels.category_counts(read_feeds(spark, data_dir)))


def average_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly average CPU load across all servers."""
    return panels.average_cpu(
        panels.category_counts(read_feeds(spark, data_dir, [SENSOR_READINGS]))
    )


def activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game events by country and day."""
    return visitors.activity_by_country(read_feed(spark, data_dir, GAME_EVENTS))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player IP addresses per game and day, per game and per day."""
    return visitors.unique_visitors(read_feed(spark, data_dir, GAME_EVENTS))
