"""Predefined server reports that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtide.schemas import FORUM_EVENTS, GAME_EVENTS, SENSOR_READINGS, SERVER_LOGS
from playtide.servers import logs, sensors
from playtide.sources.events import read_feed, read_feeds


def server_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's episodes of consecutive readings with the same state."""
    return sensors.state_episodes(read_feed(spark, data_dir, SENSOR_READINGS))


def server_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted availability per server and day."""
    return sensors.availability(read_feed(spark, data_dir, SENSOR_READINGS))


def rolling_cpu_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's mean and peak CPU load over a trailing five-minute window at every reading."""
    return sensors.rolling_cpu_stats(read_feed(spark, data_dir, SENSOR_READINGS))


def peak_concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent players per game and day."""
    return sensors.peak_players(read_feed(spark, data_dir, SENSOR_READINGS))


def logs_with_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unhealthy log records to their game's latest sensor reading to distinguish load from network issues."""
    return logs.with_sensor_state(
        *read_feeds(spark, data_dir, [SERVER_LOGS, SENSOR_READINGS]).values()
    )


def log_incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents (bursts of server failures) with their game event and forum report counts."""
    return logs.incident_impact(
        *read_feeds(spark, data_dir, [SERVER_LOGS, GAME_EVENTS, FORUM_EVENTS]).values()
    )


def approx_ping_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 ping times per game and day."""
    return logs.ping_quantiles(read_feed(spark, data_dir, SERVER_LOGS))
