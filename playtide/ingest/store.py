"""Write path for batches of raw rows, shared by streaming and polling ingest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.time import LOCAL_ZONE, utc_day
from playtide.operators.parsing import normalize_events, tag_source
from playtide.plans.feeds import Feed, drop_malformed
from playtide.schemas import FORUM_QUARANTINE, LOG_QUARANTINE, SERVER_LOGS
from playtide.session import cached
from playtide.sinks.daily import (
    append_strict,
    route_by_type,
    stored_columns,
    write_daily,
)


def ensure_datasets(spark: SparkSession, root: str, feed: str) -> None:
    """Create a feed's dataset directories, so a feed with no data yet reads as empty rather than missing."""
    for dataset in (feed, LOG_QUARANTINE) if feed == SERVER_LOGS else (feed,):
        storage.make_folder(spark, f"{root}/{dataset}")


def store_tagged(
    tagged_df: DataFrame,
    feeds: Sequence[Feed],
    root: str,
    batch_id: str,
    zone: str = LOCAL_ZONE,
) -> dict[str, int]:
    """Parse rows by `type`, route them to the datasets of `feeds` and return the row count written to each.

    Malformed log lines are quarantined with their raw text. Rows of an unknown type are dropped.
    """
    parsed_df = normalize_events(
        tagged_df, {feed.type: partial(feed.parse, zone=zone) for feed in feeds}
    )
    routes = {feed.type: feed.name for feed in feeds}
    if "corrupt" not in parsed_df.columns:
        return route_by_type(parsed_df, routes, root, batch_id)
    # Cache to avoid parsing twice. Keep raw text only for malformed lines, so no line is cached both raw and parsed.
    with cached(
        parsed_df.withColumn("linea", F.when(F.col("corrupt"), F.col("linea")))
    ) as cached_df:
        write_daily(
            cached_df.filter("corrupt").select(*stored_columns(LOG_QUARANTINE)),
            root,
            LOG_QUARANTINE,
            batch_id,
        )
        return route_by_type(drop_malformed(cached_df), routes, root, batch_id)


def quarantine_documents(lines_df: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Quarantine the malformed lines in a `stream_documents` batch and return the valid documents."""
    malformed_df = lines_df.filter(F.isnotnull("linea")).withColumn(
        "day", utc_day("arrival_ts")
    )
    write_daily(
        malformed_df.select(*stored_columns(FORUM_QUARANTINE)),
        root,
        FORUM_QUARANTINE,
        batch_id,
    )
    return lines_df.filter(F.isnull("linea")).drop("archivo", "linea")


def store_feed(
    raw_df: DataFrame, feed: Feed, root: str, batch_id: str, zone: str = LOCAL_ZONE
) -> int:
    """Ingest a batch of raw rows from one feed and return the number of events written.

    Sensor readings skip tagging and routing; a null server ID or event timestamp fails the whole batch.
    """
    if feed.type is None:
        is_valid = F.isnotnull("servidor_id") & F.isnotnull("event_ts")
        return append_strict(
            feed.events(raw_df).select(*stored_columns(feed.name)),
            root,
            feed.name,
            is_valid,
            batch_id,
        )
    return store_tagged(
        tag_source(raw_df, feed.type, feed.fuente), [feed], root, batch_id, zone
    )[feed.name]
