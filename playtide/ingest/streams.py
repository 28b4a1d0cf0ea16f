"""Streaming ingestion. Each feed runs as a separate query, so it resumes, lags and fails independently."""

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtide import storage
from playtide.config import Config
from playtide.functions.time import LOCAL_ZONE
from playtide.ingest.ledger import monitor_batch
from playtide.ingest.store import ensure_datasets, quarantine_documents, store_feed
from playtide.plans.feeds import FEEDS, ROUTED_FEEDS
from playtide.schemas import FORUM_EVENTS, SERVER_LOGS
from playtide.sources.documents import stream_documents
from playtide.sources.files import add_line_numbers, stream_log_files
from playtide.sources.tables import stream_table
from playtide.streaming.runner import StreamRun, await_queries

log = logging.getLogger(__name__)


def resume_ingest(
    raw_stream: DataFrame,
    feed: str,
    root: str,
    run: StreamRun,
    zone: str = LOCAL_ZONE,
    prepare: Callable[[DataFrame, str], DataFrame] = lambda batch, batch_id: batch,
    tap: bool = False,
) -> StreamingQuery:
    """Ingest one feed's raw stream into its dataset under `root`, resuming from the run's checkpoint.

    If `tap` is set, a routed feed's events are also sent to the monitoring tap and its input is recorded for the ledger.
    """
    spark = raw_stream.sparkSession
    ensure_datasets(spark, root, feed)

    def write_batch(batch: DataFrame, batch_id: str) -> None:
        prepared_df = prepare(batch, batch_id)
        stored_count = store_feed(prepared_df, FEEDS[feed], root, batch_id, zone)
        if tap and feed in ROUTED_FEEDS:
            monitor_batch(prepared_df, feed, root, batch_id, zone)
        state = storage.read_state(spark, _stored_count_path(run))
        if state.get("batch_id") != batch_id:
            state = {
                "batch_id": batch_id,
                "stored": stored_count,
                "total": state.get("total", 0) + stored_count,
            }
            storage.write_state(spark, _stored_count_path(run), state)
        log.info(
            "%s: %d events stored, %d in total", feed, stored_count, state["total"]
        )

    return run.for_each_batch(raw_stream, write_batch)


def read_stored_count(spark: SparkSession, run: StreamRun) -> int:
    """Return the number of events an ingest stream has stored across all batches and restarts."""
    return storage.read_state(spark, _stored_count_path(run)).get("total", 0)


def _stored_count_path(run: StreamRun) -> str:
    return f"{run.state}/stored.json"


def run_ingest(
    spark: SparkSession,
    config: Config,
    feeds: Sequence[str] = ROUTED_FEEDS,
    every: timedelta | None = None,
    tap: bool = False,
) -> dict[str, int]:
    """Stream the feed tables into their daily datasets and return the total stored event count per feed.

    If the trigger interval `every` is set, run until stopped. Otherwise, process the available input and exit.
    """
    runs = {feed: StreamRun(f"{config.state}/ingest/{feed}", every) for feed in feeds}
    streams = {
        feed: stream_table(spark, config.source, feed, config.max_files_per_batch)
        for feed in feeds
    }
    await_queries(
        *[
            resume_ingest(
                streams[feed], feed, config.output, runs[feed], config.zone, tap=tap
            )
            for feed in feeds
        ]
    )
    return {feed: read_stored_count(spark, run) for feed, run in runs.items()}


def ingest_document_files(
    spark: SparkSession, path: str, config: Config, every: timedelta | None = None
) -> int:
    """Stream JSON Lines files into the forum dataset, quarantine invalid records and return the total stored count."""
    run = StreamRun(f"{config.state}/ingest/document_files", every)
    documents = stream_documents(spark, path, config.max_files_per_batch)

    def quarantine_invalid(batch: DataFrame, batch_id: str) -> DataFrame:
        return quarantine_documents(batch, config.output, batch_id)

    await_queries(
        resume_ingest(
            documents, FORUM_EVENTS, config.output, run, prepare=quarantine_invalid
        )
    )
    return read_stored_count(spark, run)


def ingest_log_files(
    spark: SparkSession, path: str, config: Config, every: timedelta | None = None
) -> int:
    """Stream a directory of rotated CSV logs, starting with existing files, and return the total stored count."""
    run = StreamRun(f"{config.state}/ingest/log_files", every)
    lines = stream_log_files(spark, path, config.max_files_per_batch)
    await_queries(
        resume_ingest(
            lines,
            SERVER_LOGS,
            config.output,
            run,
            config.zone,
            lambda batch, _: add_line_numbers(batch),
        )
    )
    return read_stored_count(spark, run)
