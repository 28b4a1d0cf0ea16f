"""Windowed counts that are published once and never updated, so late events are not counted.

A window closes at a fixed deadline in arrival time. Unlike an event-time watermark, this gives the same
result however the input is batched, and a future-dated event cannot close other events' windows early.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide import storage
from playtide.activity.merge import enrich_activity
from playtide.functions.numbers import decimal_to_double
from playtide.functions.time import (
    EPOCH,
    MINUTE,
    floor_time,
    shift_time,
    slot_start,
    time_slot,
)
from playtide.operators.frames import union_with_label
from playtide.plans.catalog import Catalog
from playtide.session import staged
from playtide.sinks.daily import write_daily
from playtide.sources.daily import read_daily
from playtide.streaming.runner import StreamRun
from playtide.streaming.windows import (
    COUNT_COLUMNS,
    ENRICHED_COLUMNS,
    WINDOW_DURATION,
    top_games_per_window,
    windowed_activity,
)

log = logging.getLogger(__name__)

ALL_EVENTS = "player_events"
PUBLISHED = "published_activity"
CLOSED_ENRICHED = "closed_enriched_windows"
_COMMON_COLUMNS = (
    "dataset string, appid bigint, event_ts timestamp, arrival_ts timestamp"
)


def _max_window(*windows: int | None) -> int | None:
    return max((window for window in windows if window is not None), default=None)


@dataclass
class _FeedWatermark:
    """One feed's progress, as window indexes counted from the epoch.

    Windows before `done` are published and those before `due` are past their deadline. `last` is the latest window
    with an event, and `silent_since` is the highest `due` across feeds at the time this feed became idle.
    """

    done: int | None = None
    due: int | None = None
    last: int | None = None
    silent_since: int | None = None


@dataclass
class _PublishProgress:
    """Publisher state. `closed` is the first window not yet published by every feed; `issues` counts publications."""

    batch_id: str | None = None
    late: int = 0
    issues: int = 0
    closed: int | None = None
    clocks: dict[str, _FeedWatermark] = field(default_factory=dict)


@dataclass(frozen=True)
class DeadlinePublisher:
    """Stores every event under `root` and publishes each feed's windows `grace` after they end.

    Each feed has its own watermark, based on its latest arrival time, so a lagging feed neither loses data nor blocks
    other feeds. Batches should come in arrival order: a row in an already published window is reported as late. If a
    feed sends nothing while the others advance by `idle`, its watermark then trails theirs by that interval.

    Attributes:
        on_closed: called with the counts for the windows that all feeds have now published, and a publication id.
    """

    spark: SparkSession
    root: str
    run: StreamRun
    length: timedelta = WINDOW_DURATION
    grace: timedelta = MINUTE
    idle: timedelta = 30 * MINUTE
    on_closed: Callable[[DataFrame, str], object] | None = None

    def start(self, streams: Mapping[str, DataFrame]) -> StreamingQuery:
        """Start or resume the query over streams of parsed events."""
        storage.make_folder(self.spark, f"{self.root}/{PUBLISHED}")
        return self.run.for_each_batch(
            union_with_label(streams), partial(self._process, list(streams))
        )

    def flush(self) -> None:
        """Publish the windows that are still open. Call this only at the end of the input, not on a temporary stop."""
        progress = self._progress()
        last_window = _max_window(
            *(watermark.last for watermark in progress.clocks.values())
        )
        if last_window is not None:
            for watermark in progress.clocks.values():
                watermark.due = _max_window(watermark.due, last_window + 1)
            self._publish(progress)

    def late_rows(self) -> int:
        return self._progress().late

    def published(self, since: date | None = None) -> DataFrame:
        return read_daily(self.spark, self.root, PUBLISHED, since, COUNT_COLUMNS)

    def stored_events(self, since: date | None = None) -> DataFrame:
        """Read the stored events, with only the columns common to all feeds."""
        return read_daily(self.spark, self.root, ALL_EVENTS, since, _COMMON_COLUMNS)

    def _on_time(self) -> Column:
        return F.col("arrival_ts") < shift_time(
            floor_time("event_ts", self.length), self.length + self.grace
        )

    def _before(self, time: str, window: int | None) -> Column:
        return (
            F.lit(False)
            if window is None
            else F.col(time) < slot_start(F.lit(window), self.length)
        )

    def _first_day(self, *windows: int | None) -> date | None:
        return None if None in windows else (EPOCH + min(windows) * self.length).date()

    def _process(self, feeds: list[str], batch: DataFrame, batch_id: str) -> None:
        progress = self._progress()
        if progress.batch_id != batch_id:
            watermarks = {
                feed: progress.clocks.get(feed, _FeedWatermark()) for feed in feeds
            }
            metrics = self._store(batch, batch_id, watermarks)
            self._advance(watermarks, metrics)
            progress = replace(
                progress,
                batch_id=batch_id,
                late=progress.late + metrics["late"],
                clocks=watermarks,
            )
            log.info(
                "batch %s: %d late rows, %d in total",
                batch_id,
                metrics["late"],
                progress.late,
            )
        self._publish(progress)

    def _store(
        self, batch: DataFrame, batch_id: str, clocks: Mapping[str, _FeedWatermark]
    ) -> dict:
        """Write the full events. Return the `late` row count and each feed's latest and first not-yet-due windows."""
        is_late = ~self._on_time()
        metric_exprs = []
        observation = Observation()
        for feed, watermark in clocks.items():
            in_feed = F.col("dataset") == feed
            max_event_ts, max_arrival_ts = (
                F.max(F.when(in_feed, F.col(name)))
                for name in ("event_ts", "arrival_ts")
            )
            metric_exprs.append(
                time_slot(max_event_ts, self.length).alias(f"last_{feed}")
            )
            metric_exprs.append(
                time_slot(shift_time(max_arrival_ts, -self.grace), self.length).alias(
                    f"due_{feed}"
                )
            )
            is_late |= in_feed & self._before("event_ts", watermark.done)
        observed_df = batch.observe(
            observation, F.count(F.when(is_late, 1)).alias("late"), *metric_exprs
        )
        write_daily(observed_df, self.root, ALL_EVENTS, batch_id)
        return observation.get

    def _advance(self, clocks: Mapping[str, _FeedWatermark], metrics: dict) -> None:
        for feed, watermark in clocks.items():
            watermark.due, watermark.last = _max_window(
                watermark.due, metrics[f"due_{feed}"]
            ), _max_window(watermark.last, metrics[f"last_{feed}"])
        max_due = _max_window(*(watermark.due for watermark in clocks.values()))
        idle_windows = -(-self.idle // self.length)
        for feed, watermark in clocks.items():
            if metrics[f"due_{feed}"] is not None:
                watermark.silent_since = None
            elif watermark.silent_since is None:
                watermark.silent_since = max_due
            elif max_due - watermark.silent_since >= idle_windows:
                watermark.due = _max_window(watermark.due, max_due - idle_windows)

    def _publish(self, progress: _PublishProgress) -> None:
        """Publish the windows that have become due. Progress is saved first, so a retry republishes all of them."""
        self._save(progress)
        pending = {
            feed: watermark
            for feed, watermark in progress.clocks.items()
            if watermark.due != watermark.done
        }
        if not pending:
            return
        feed_filters = (
            (F.col("dataset") == feed)
            & ~self._before("event_ts", watermark.done)
            & self._before("event_ts", watermark.due)
            for feed, watermark in pending.items()
        )
        events_df = self.stored_events(
            self._first_day(*(watermark.done for watermark in pending.values()))
        )
        eligible_df = events_df.filter(
            reduce(lambda left, right: left | right, feed_filters)
            & self._on_time()
            & F.isnotnull("appid")
        )
        publication_id = f"issue-{progress.issues:08d}"
        write_daily(
            windowed_activity(eligible_df, self.length),
            self.root,
            PUBLISHED,
            publication_id,
        )
        due_windows = [watermark.due for watermark in progress.clocks.values()]
        closed = None if None in due_windows else min(due_windows)
        if self.on_closed and closed != progress.closed:
            is_newly_closed = ~self._before(
                "window_start", progress.closed
            ) & self._before("window_start", closed)
            self.on_closed(
                self.published(self._first_day(progress.closed)).filter(
                    is_newly_closed
                ),
                publication_id,
            )
        watermarks = {
            feed: replace(watermark, done=watermark.due)
            for feed, watermark in progress.clocks.items()
        }
        self._save(
            replace(
                progress, issues=progress.issues + 1, closed=closed, clocks=watermarks
            )
        )

    def _progress(self) -> _PublishProgress:
        state = storage.read_state(self.spark, f"{self.run.state}/progress.json")
        return _PublishProgress(
            **state
            | {
                "clocks": {
                    feed: _FeedWatermark(**values)
                    for feed, values in state.get("clocks", {}).items()
                }
            }
        )

    def _save(self, progress: _PublishProgress) -> None:
        storage.write_state(
            self.spark, f"{self.run.state}/progress.json", asdict(progress)
        )


def build_activity_publisher(
    spark: SparkSession,
    root: str,
    run: StreamRun,
    delay: timedelta = MINUTE,
    length: timedelta = WINDOW_DURATION,
) -> DeadlinePublisher:
    """Build a job that counts each event unless it arrives `delay` or more after the end of its window."""
    return DeadlinePublisher(spark, root, run, length, delay)


def with_catalog_enrichment(
    job: DeadlinePublisher, load_catalog: Callable[[], Catalog], k: int | None = 100
) -> DeadlinePublisher:
    """Return a copy of `job` that also appends each closed window's top games, enriched with the current catalog."""
    storage.make_folder(job.spark, f"{job.root}/{CLOSED_ENRICHED}")

    def write_enriched(counts_df: DataFrame, publication_id: str) -> None:
        with staged(top_games_per_window(counts_df, k)) as activity_df:
            enriched_df = enrich_activity(activity_df, load_catalog()).withColumn(
                "price", decimal_to_double("price")
            )
            write_daily(
                enriched_df.hint("rebalance", "day"),
                job.root,
                CLOSED_ENRICHED,
                publication_id,
            )

    return replace(job, on_closed=write_enriched)


def closed_enriched_windows(spark: SparkSession, root: str) -> DataFrame:
    """Read the enriched windows written by a `with_catalog_enrichment` job."""
    return read_daily(spark, root, CLOSED_ENRICHED, schema=ENRICHED_COLUMNS)
