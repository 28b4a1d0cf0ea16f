"""Incremental ingest by polling, for sources that cannot be streamed.

The batch ID is derived from the poll number, and both the number and the cursor are committed only after the write.
If the job fails in between, the next poll reuses the same number and cursor and overwrites the partial batch.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.config import Config
from playtide.functions.time import (
    DAY,
    SECOND,
    ceil_time,
    to_micros,
    parse_iso_time,
    run_clock,
    utc_day,
)
from playtide.ingest.repair import prepare_events
from playtide.ingest.store import ensure_datasets, store_feed
from playtide.operators.joins import broadcast_or_salt
from playtide.operators.timeline import running_max
from playtide.plans.feeds import FEEDS
from playtide.schemas import FORUM_EVENTS, FORUM_QUARANTINE, GAME_EVENTS
from playtide.session import materialize
from playtide.sinks.daily import append_missing
from playtide.sinks.tables import Table
from playtide.sources.documents import read_documents, read_invalid_export_lines
from playtide.sources.tables import (
    Increment,
    sort_increment,
    read_incremental,
    read_table,
    filter_after_cursor,
)

log = logging.getLogger(__name__)

POLL_PERIOD = 10 * SECOND

UNWRAPPED_EXPORT = "forum_export"
_UNWRAPPED_SCHEMA = (
    "object_id string, poll int, appid bigint, usuario_id bigint, tipo_interaccion string, comentario string, "
    "event_ts timestamp"
)

# Takes the saved cursor (None on the first poll) and returns the rows after it with the new cursor.
IncrementReader = Callable[[int | str | dict | None], Increment]


def poll(
    spark: SparkSession,
    cursor_path: str,
    read: IncrementReader,
    store: Callable[[DataFrame, int], object],
) -> bool:
    """Read rows after the saved cursor, call `store(rows, poll_number)`, then commit the new cursor.

    Returns whether the cursor advanced. If it did not, the poll is a no-op.
    """
    state = storage.read_state(spark, cursor_path)
    rows, cursor = read(state.get("cursor"))
    if cursor == state.get("cursor"):
        return False
    poll_number = state.get("polls", 0) + 1
    store(rows, poll_number)
    storage.write_state(spark, cursor_path, {"cursor": cursor, "polls": poll_number})
    return True


def _poll_feed(
    spark: SparkSession, config: Config, feed: str, by: str, read: IncrementReader
) -> int | None:
    """Poll a feed once and return the number of events written, or None if the cursor did not advance."""
    counts = []

    def write_batch(rows: DataFrame, poll_number: int) -> None:
        counts.append(
            store_feed(
                rows,
                FEEDS[feed],
                config.output,
                f"{by}-poll-{poll_number:08d}",
                config.zone,
            )
        )

    ensure_datasets(spark, config.output, feed)
    return (
        counts[0]
        if poll(spark, _cursor_path(config, feed, by), read, write_batch)
        else None
    )


def _cursor_path(config: Config, feed: str, by: str) -> str:
    return f"{config.state}/cursors/{feed}-{by}.json"


def _game_reader(
    spark: SparkSession, config: Config, table: DataFrame | None, as_of: datetime | None
) -> IncrementReader:
    poll_ts = F.lit(run_clock(as_of).as_of)

    def read_increment(last_id: int | None) -> Increment:
        if table is not None:
            rows, cursor = filter_after_cursor(table, "id", last_id)
        else:
            rows, cursor = read_incremental(
                spark, config.game_database or config.source, GAME_EVENTS, "id", last_id
            )
        arrival_ts = (
            F.coalesce("arrival_ts", poll_ts)
            if "arrival_ts" in rows.columns
            else poll_ts
        )
        return sort_increment(
            Increment(rows.withColumn("arrival_ts", arrival_ts), cursor), "id"
        )

    return read_increment


def poll_game_events(
    spark: SparkSession,
    config: Config,
    table: DataFrame | None = None,
    as_of: datetime | None = None,
) -> bool:
    """Poll game events once from `table` or the configured source, using the increasing `id` as the cursor.

    If the source provides no `arrival_ts`, it defaults to the poll time `as_of`.
    """
    return (
        _poll_feed(
            spark, config, GAME_EVENTS, "id", _game_reader(spark, config, table, as_of)
        )
        is not None
    )


def backfill_game_events(
    spark: SparkSession,
    config: Config,
    table: DataFrame | None = None,
    as_of: datetime | None = None,
) -> int:
    """Backfill all missing game events, including those the cursor skipped, and return the number written.

    Polls first, then backfills only up to the new cursor, so later polls cannot duplicate a backfilled row.
    """
    read = _game_reader(spark, config, table, as_of)
    n_written = _poll_feed(spark, config, GAME_EVENTS, "id", read) or 0
    cursor = storage.read_state(spark, _cursor_path(config, GAME_EVENTS, "id")).get(
        "cursor"
    )
    if cursor is not None:
        candidates_df = prepare_events(
            read(None).rows.filter(F.col("id") <= cursor), GAME_EVENTS, config.zone
        )
        n_written += append_missing(
            candidates_df, config.output, GAME_EVENTS, ["id"], among=F.lit(True)
        )
    log.info("%s: %d rows swept up", GAME_EVENTS, n_written)
    return n_written


def poll_forum_export(spark: SparkSession, config: Config, path: str) -> bool:
    """Poll a document store export once into the forum dataset, using the increasing document ID as the cursor.

    Malformed lines have no ID for the cursor to track, so they are quarantined when first seen.
    """
    malformed_df = read_invalid_export_lines(spark, path).withColumn(
        "day", utc_day("arrival_ts")
    )
    append_missing(
        malformed_df,
        config.output,
        FORUM_QUARANTINE,
        ["archivo", "linea"],
        among=F.lit(True),
    )
    return (
        _poll_feed(
            spark,
            config,
            FORUM_EVENTS,
            "object_id",
            partial(read_documents, spark, path),
        )
        is not None
    )


def unwrap_forum_export(
    spark: SparkSession, config: Config, path: str, run_number: int
) -> Table:
    """Poll the export once into a flat table that retains document IDs, with `poll` set to `run_number`.

    Each scheduled run has a unique number, which its retries reuse. Unlike ingest, this does not normalize
    documents into events: an unparseable date leaves `event_ts` null.
    """
    table = Table(
        spark, f"{config.output}/{UNWRAPPED_EXPORT}", _UNWRAPPED_SCHEMA, "poll"
    )
    extra_columns = {
        "poll": F.lit(run_number),
        "event_ts": parse_iso_time("fecha_evento"),
    }
    cursor_path = f"{config.state}/cursors/{UNWRAPPED_EXPORT}.json"
    read = partial(read_documents, spark, path)
    poll(
        spark,
        cursor_path,
        read,
        lambda df, _: table.overwrite(df.withColumns(extra_columns)),
    )
    return table


def poll_arrivals(
    spark: SparkSession, config: Config, feed: str, as_of: datetime
) -> bool:
    """Ingest the rows of a feed table that arrived by `as_of` and were not read by an earlier poll.

    The cursor stores the last poll's timestamp and file list. New files are read from the start, so late-arriving
    sensor readings, which have an event time but no arrival time, are not lost.
    """
    arrival_ts = F.col(FEEDS[feed].arrival)

    def read_increment(last_cursor: dict | None) -> Increment:
        table = read_table(spark, config.source, feed)
        rows = table.filter(arrival_ts <= as_of)
        cursor = {"time": to_micros(as_of), "files": sorted(table.inputFiles())}
        if last_cursor:
            cursor["time"] = max(cursor["time"], last_cursor["time"])
            watermark = F.timestamp_micros(F.lit(last_cursor["time"]))
            rows = rows.filter(arrival_ts > watermark)
            if new_files := set(cursor["files"]).difference(last_cursor["files"]):
                late_df = (
                    spark.read.schema(table.schema)
                    .parquet(*map(unquote, new_files))
                    .filter(arrival_ts <= watermark)
                )
                rows = rows.union(late_df)
        return Increment(rows, cursor)

    return _poll_feed(spark, config, feed, "arrival", read_increment) is not None


def cursor_missed_rows(rows: DataFrame, period: timedelta = POLL_PERIOD) -> DataFrame:
    """Return the game events that an ID cursor skips because a higher ID was visible in an earlier poll.

    Adds `poll_ts`, the first poll in which the row is visible, and `cursor_id`, the cursor at the start of that poll.
    """
    events_df = rows.select(
        "id", "appid", "arrival_ts", ceil_time("arrival_ts", period).alias("poll_ts")
    )
    polls_df = events_df.groupBy("poll_ts").agg(
        F.min("id").alias("lowest"), F.max("id").alias("cursor_id")
    )
    cursors_df = running_max(
        materialize(polls_df), [], "poll_ts", ["cursor_id"], width=DAY, inclusive=False
    )
    affected_polls_df = materialize(
        cursors_df.filter(F.col("cursor_id") > F.col("lowest")).drop("lowest")
    )
    return broadcast_or_salt(
        events_df, affected_polls_df, ["poll_ts"], by=["id"]
    ).filter(F.col("cursor_id") > F.col("id"))
