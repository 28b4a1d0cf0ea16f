"""Time series for the main dashboard: per-source panels, system health and average CPU load."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.config import Config
from playtide.functions.numbers import sum_where
from playtide.functions.time import HOUR, day_sort_key, floor_time, midnight, utc_day
from playtide.operators.frames import union_with_label, union_sources
from playtide.plans.feeds import FEEDS, ONLINE, valid_cpu
from playtide.schemas import FEED_NAMES, SENSOR_READINGS, SERVER_LOGS
from playtide.session import materialize
from playtide.sinks.tables import Table
from playtide.sources.events import EventSource, StoredEvents

DASHBOARD = "dashboard_series"
SERIES_SCHEMA = "panel string, hour_start timestamp, category string, n_events bigint, value double, day date"


def category_counts(
    events: Mapping[str, DataFrame], bucket_size: timedelta = HOUR
) -> DataFrame:
    """Aggregate event counts and CPU sums by time bucket and category, in a single pass shared by all series."""

    def project_feed(name: str, df: DataFrame) -> DataFrame:
        cpu = valid_cpu() if name == SENSOR_READINGS else F.lit(None).cast("double")
        bucket_start = floor_time("event_ts", bucket_size).alias("hour_start")
        return df.select(
            bucket_start,
            F.col(FEEDS[name].category).alias("category"),
            cpu.alias("cpu"),
        )

    return (
        union_with_label({name: project_feed(name, df) for name, df in events.items()})
        .groupBy("dataset", "hour_start", "category")
        .agg(
            F.count("*").alias("n_events"),
            F.count("cpu").alias("n_cpu"),
            F.sum("cpu").alias("sum_cpu"),
        )
    )


def source_panels(counts: DataFrame) -> DataFrame:
    """Build one panel per source with each category's event count and share of the time bucket."""
    totals = counts.groupBy("dataset", "hour_start").agg(
        F.sum("n_events").alias("total")
    )
    with_totals = counts.join(totals, ["dataset", "hour_start"])
    return _to_series(
        with_totals,
        F.col("dataset"),
        F.col("category"),
        F.col("n_events") / F.col("total"),
    )


def system_health(counts: DataFrame) -> DataFrame:
    """Compute the share of records that report a server online, separately for logs and sensor readings."""
    online_count = sum_where(F.lower("category") == ONLINE, "n_events")
    status_counts = (
        counts.filter(F.col("dataset").isin(SERVER_LOGS, SENSOR_READINGS))
        .groupBy("dataset", "hour_start")
        .agg(F.sum("n_events").alias("n_events"), online_count.alias("online"))
    )
    return _to_series(
        status_counts,
        F.lit("system_health"),
        F.col("dataset"),
        F.col("online") / F.col("n_events"),
    )


def average_cpu(counts: DataFrame) -> DataFrame:
    """Compute the mean of the valid CPU readings per time bucket."""
    cpu_totals = (
        counts.filter(F.col("n_cpu") > 0)
        .groupBy("hour_start")
        .agg(F.sum("n_cpu").alias("n_events"), F.sum("sum_cpu").alias("total"))
    )
    return _to_series(
        cpu_totals,
        F.lit("average_cpu"),
        F.lit("all"),
        F.col("total") / F.col("n_events"),
    )


def _to_series(
    df: DataFrame, panel: Column, category: Column, value: Column
) -> DataFrame:
    return df.select(
        panel.alias("panel"),
        "hour_start",
        category.alias("category"),
        "n_events",
        value.alias("value"),
    )


def refresh_dashboard(
    spark: SparkSession,
    config: Config,
    since: date | None = None,
    events: EventSource | None = None,
) -> Table:
    """Recompute the series and overwrite them in the dashboard's serving table.

    Args:
        since: first day to recompute (default: all days); earlier partitions are neither read nor modified.
        events: source to read the feeds from; defaults to the ingested datasets.
    """
    source = events or StoredEvents(config.output)
    feeds = {
        name: source.read(spark, name, since and midnight(since)) for name in FEED_NAMES
    }
    counts = materialize(category_counts(feeds))
    series = union_sources(
        [source_panels(counts), system_health(counts), average_cpu(counts)]
    )
    series = series.withColumn("day", utc_day("hour_start"))
    if since:
        series = series.filter(F.col("day") >= since)
    table = Table(spark, f"{config.output}/{DASHBOARD}", SERIES_SCHEMA, "day")
    stale_partitions = [
        day
        for day in table.partitions()
        if not since or day_sort_key(day) >= day_sort_key(since)
    ]
    table.overwrite(series.hint("rebalance", "day"), stale_partitions)
    return table
