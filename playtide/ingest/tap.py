"""A monitoring tap that emits every parsed event as a JSON document."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide.functions.text import to_json_document
from playtide.operators.frames import union_sources
from playtide.plans.feeds import FEEDS, LOG_FIELDS
from playtide.schemas import SERVER_LOGS, TABLES, column_names
from playtide.streaming.runner import StreamRun

TAP_SCHEMA = (
    "type string, appid bigint, event_ts timestamp, fields string, document string"
)


def producer_fields(feed: str) -> list[str]:
    """Return the names of the fields written by a feed's producer, sorted by code point."""
    names = LOG_FIELDS if feed == SERVER_LOGS else column_names(TABLES[feed])
    return sorted(set(names) - {"object_id", "arrival_ts"})


def to_tap_documents(
    events_by_feed: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    """Union the feeds into one row per event, with its non-null field names, JSON document and any `extra_cols`."""
    return union_sources(
        _to_feed_documents(feed, df, extra_cols) for feed, df in events_by_feed.items()
    )


def _to_feed_documents(
    feed: str, events: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    fields = producer_fields(feed)
    return events.withColumn("type", F.lit(FEEDS[feed].type)).select(
        "type",
        "appid",
        "event_ts",
        F.concat_ws(",", *[F.when(F.isnotnull(name), name) for name in fields]).alias(
            "fields"
        ),
        to_json_document(*fields, "type", F.col("event_ts").alias("@timestamp")).alias(
            "document"
        ),
        *extra_cols,
    )


def start_event_tap(
    streams: Mapping[str, DataFrame], path: str, run: StreamRun
) -> StreamingQuery:
    """Write every event from the given streams to the monitoring table at `path`, exactly once."""
    return run.start(
        to_tap_documents(streams).writeStream.format("parquet").option("path", path)
    )
