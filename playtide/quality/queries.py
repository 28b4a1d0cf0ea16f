"""Predefined data quality queries over a directory of tables. Any writes go to a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.config import scratch_config
from playtide.functions.time import HOUR, Schedule
from playtide.period import NOW, START
from playtide.plans.feeds import ROUTED_FEEDS
from playtide.quality import health, history, profiles
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS, SENSOR_READINGS
from playtide.session import scratch_folder
from playtide.sources.events import RawEvents, read_feeds
from playtide.sources.tables import read_table

CHECK_RUNS = Schedule(START + health.CHECK_PERIOD, NOW, health.CHECK_PERIOD)
CLOSED_HOURS = Schedule(START, NOW - HOUR, HOUR)


def run_quality_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Check the raw feeds one period before `as_of` and again at `as_of`, and return the second run's verdicts.

    No other job has run, so the enriched activity dataset is unreachable and the KPI summary is missing.
    """
    config = scratch_config(spark, data_dir)
    for run_ts in (as_of - health.CHECK_PERIOD, as_of):
        result = health.check_health(
            spark, config, run_ts, RawEvents(data_dir, arrived_by=run_ts)
        )
    return result.verdicts.select(
        *(
            "check_name",
            "dataset",
            "ok",
            "status",
            "conteo_anterior",
            "conteo_actual",
            "antiguedad_min",
        ),
        F.lit(result.n_problems).alias("n_problems"),
        F.lit(result.failed).alias("failed"),
    )


def growth_check_history(
    spark: SparkSession, data_dir: str, runs: Schedule = CHECK_RUNS
) -> DataFrame:
    """Return the growth verdict for each feed and scheduled run."""
    return history.growth_history(read_feeds(spark, data_dir), runs)


def freshness_check_history(
    spark: SparkSession, data_dir: str, runs: Schedule = CHECK_RUNS
) -> DataFrame:
    """Return the freshness verdict for each feed and scheduled run."""
    return history.freshness_history(read_feeds(spark, data_dir), runs)


def quality_report_history(
    spark: SparkSession, data_dir: str, runs: Schedule = CHECK_RUNS
) -> DataFrame:
    """Save and return the report for each scheduled run."""
    reports = history.report_history(read_feeds(spark, data_dir), runs)
    return history.save_reports(reports, scratch_folder(spark)).read().drop("day")


def feed_volume_anomalies(
    spark: SparkSession, data_dir: str, hours: Schedule = CLOSED_HOURS
) -> DataFrame:
    """Compare each feed's hourly volume with the same hour on previous days."""
    return history.volume_anomalies(read_feeds(spark, data_dir), hours)


def server_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return freshness and historical event gaps for each sensor server and log host."""
    return profiles.sender_freshness(
        read_feeds(spark, data_dir, list(profiles.SENDER_COLUMNS)), as_of
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field of the structured feeds by day."""
    structured_feeds = (GAME_EVENTS, FORUM_EVENTS, SENSOR_READINGS)
    return profiles.field_profile(
        {name: read_table(spark, data_dir, name) for name in structured_feeds}
    )


def feed_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of events that violate their producer's rules."""
    return profiles.rule_violations(read_feeds(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicate rows caused by retries."""
    return profiles.duplicate_deliveries(read_feeds(spark, data_dir))


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the lag from event time to ingestion, per feed and hour."""
    return profiles.arrival_lags(read_feeds(spark, data_dir, ROUTED_FEEDS))
