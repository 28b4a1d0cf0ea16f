"""Read parsed events by dataset name, from the stored datasets or directly from the raw feeds."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.operators.frames import empty_frame
from playtide.plans.feeds import FEEDS, PLAYER_FEEDS
from playtide.schemas import FEED_NAMES
from playtide.session import run_concurrently
from playtide.sources.daily import get_daily_fingerprints, read_daily, read_days
from playtide.sources.tables import read_table, stream_table, get_time_zone

log = logging.getLogger(__name__)


class DatasetStats(NamedTuple):
    """A dataset's event count and its latest event time in microseconds since the epoch."""

    n_events: int
    latest: int | None


def _stats_aggregates() -> tuple[Column, Column]:
    return F.count("*"), F.unix_micros(F.max("event_ts"))


class EventSource(Protocol):
    def read(
        self, spark: SparkSession, dataset: str, since: datetime | None = None
    ) -> DataFrame:
        """Read a dataset's events. Implementations may skip events before `since` (UTC)."""

    def census(self, spark: SparkSession, dataset: str) -> DatasetStats:
        """Return the event count and latest event time of the whole dataset."""


@dataclass(frozen=True)
class StoredEvents:
    """Reads the daily datasets that ingestion wrote under `root`. `census` caches per-day stats under `state`."""

    root: str
    state: str | None = None

    def read(
        self, spark: SparkSession, dataset: str, since: datetime | None = None
    ) -> DataFrame:
        return read_daily(spark, self.root, dataset, since and since.date())

    def census(self, spark: SparkSession, dataset: str) -> DatasetStats:
        """Return dataset stats, scanning only partitions changed since the last call, including by file deletion."""
        dataset_path = f"{self.root}/{dataset}"
        cache_path = f"{self.state}/census/{dataset}.json"
        if not storage.exists(spark, dataset_path):
            raise FileNotFoundError(dataset_path)
        cached = storage.read_state(spark, cache_path) if self.state else {}
        fingerprints = get_daily_fingerprints(spark, self.root, dataset)
        entries = {
            day: {"footprint": fingerprint, "figures": [0, None]}
            for day, fingerprint in fingerprints.items()
        }
        unchanged = {
            day: entry
            for day, entry in cached.items()
            if entry["footprint"] == fingerprints.get(day)
        }
        if changed_days := entries.keys() - unchanged:
            stats_df = (
                read_days(spark, self.root, dataset, changed_days)
                .groupBy("day")
                .agg(*_stats_aggregates())
            )
            for day, *stats in stats_df.withColumn(
                "day", F.col("day").cast("string")
            ).collect():
                entries[day]["figures"] = stats
        entries |= unchanged
        if self.state and entries != cached:
            storage.write_state(spark, cache_path, entries)
        daily_stats = [DatasetStats(*entry["figures"]) for entry in entries.values()]
        latest_times = [day.latest for day in daily_stats if day.latest is not None]
        return DatasetStats(
            sum(day.n_events for day in daily_stats), max(latest_times, default=None)
        )


@dataclass(frozen=True)
class RawEvents:
    """Reads and parses the raw feed tables under `root`, optionally as of an earlier arrival time."""

    root: str
    zone: str | None = None
    arrived_by: datetime | None = None

    def read(
        self, spark: SparkSession, dataset: str, since: datetime | None = None
    ) -> DataFrame:
        if dataset not in FEEDS:
            raise FileNotFoundError(f"{dataset} is not a feed of {self.root}")
        feed = FEEDS[dataset]
        raw_df = read_table(spark, self.root, dataset)
        if self.arrived_by is not None:
            raw_df = raw_df.filter(F.col(feed.arrival) <= self.arrived_by)
        if since is not None:
            raw_df = feed.possibly_since(raw_df, since)
        return feed.events(raw_df, self.zone or get_time_zone(self.root))

    def census(self, spark: SparkSession, dataset: str) -> DatasetStats:
        return DatasetStats(
            *self.read(spark, dataset).agg(*_stats_aggregates()).first()
        )


class AvailableDatasets(NamedTuple):
    """A DataFrame per dataset (empty if unreachable) and the names of the unreachable datasets."""

    frames: dict[str, DataFrame]
    unreachable: list[str]


def read_available(
    spark: SparkSession,
    datasets: Sequence[str],
    read_fn: Callable[[str], DataFrame],
    schema: str,
) -> AvailableDatasets:
    """Call `read_fn` for all datasets concurrently. On a storage error, log a warning and use an empty DataFrame.

    A lazy `read_fn` detects missing or inaccessible paths; one that materializes also detects corrupt files.
    """
    results = try_read_datasets(spark, datasets, read_fn)
    unreachable = [dataset for dataset, df in results.items() if df is None]
    return AvailableDatasets(
        results | {dataset: empty_frame(spark, schema) for dataset in unreachable},
        unreachable,
    )


def try_read_datasets[R](
    spark: SparkSession, datasets: Sequence[str], read_fn: Callable[[str], R]
) -> dict[str, R | None]:
    """Return the result of `read_fn` for each dataset. On a storage error, log a warning and use None."""

    def try_read(dataset: str) -> R | None:
        try:
            return read_fn(dataset)
        except (FileNotFoundError, AnalysisException, Py4JJavaError) as error:
            if not _is_storage_error(spark, error):
                raise
            log.warning(
                "dataset %s is unreachable and counts as empty: %.400s", dataset, error
            )
            return None

    return dict(zip(datasets, run_concurrently(spark, try_read, datasets), strict=True))


def _is_storage_error(spark: SparkSession, error: Exception) -> bool:
    """Return whether the error was caused by storage rather than by the query."""
    if isinstance(error, AnalysisException):
        return error.getCondition() == "PATH_NOT_FOUND"
    if isinstance(error, Py4JJavaError):
        io_exception_class = spark._jvm.java.lang.Class.forName("java.io.IOException")
        return io_exception_class.isInstance(
            error.java_exception
        ) or "[FAILED_READ_FILE" in str(error)
    return True


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed table as parsed events."""
    return RawEvents(root).read(spark, name)


def read_feeds(
    spark: SparkSession,
    root: str,
    names: Sequence[str] = FEED_NAMES,
    since: datetime | None = None,
) -> dict[str, DataFrame]:
    """Read several raw feed tables as parsed events. Most events before `since` are filtered out before parsing."""
    return {name: RawEvents(root).read(spark, name, since) for name in names}


def stream_feed(
    spark: SparkSession,
    root: str,
    name: str,
    zone: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream one raw feed table as parsed events."""
    return FEEDS[name].events(
        stream_table(spark, root, name, max_files), zone or get_time_zone(root)
    )


def stream_feeds(
    spark: SparkSession,
    root: str,
    names: Sequence[str] = PLAYER_FEEDS,
    zone: str | None = None,
    max_files: int | None = None,
) -> dict[str, DataFrame]:
    """Stream several feeds for one query, reading at most `max_files` files per feed in each batch."""
    return {name: stream_feed(spark, root, name, zone, max_files) for name in names}
