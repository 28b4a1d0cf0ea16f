"""Individual ingest steps, each run over full tables so its output can be inspected."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions import time
from playtide.ingest import readings
from playtide.ingest.repair import prepare_events
from playtide.ingest.store import store_feed, store_tagged
from playtide.operators import frames, parsing
from playtide.period import NOW
from playtide.plans.feeds import (
    FEEDS,
    LOG_FIELDS,
    LOG_NUMERIC_TYPES,
    ROUTED_FEEDS,
    drop_malformed,
)
from playtide.quality.checks import MONITORED_DATASETS, dataset_counts
from playtide.schemas import FORUM_EVENTS, GAME_EVENTS, SENSOR_READINGS, SERVER_LOGS
from playtide.session import scratch_folder
from playtide.sinks import daily as sinks
from playtide.sinks import documents
from playtide.sources import daily, events, tables
from playtide.sources.tables import read_table, get_time_zone
from playtide.streaming.runner import create_temp_run, await_queries

_EVENT_TIME_COLUMNS = ("event_ts", "ts_parse_failed", "day")


def _read_tagged_feed(
    spark: SparkSession, data_dir: str, name: str, read: Callable = read_table
) -> DataFrame:
    feed = FEEDS[name]
    raw_df = read(spark, data_dir, name)
    return parsing.tag_source(raw_df, feed.type, feed.fuente) if feed.type else raw_df


def _read_all_feeds(
    spark: SparkSession, data_dir: str, read: Callable = read_table
) -> DataFrame:
    return frames.union_sources(
        _read_tagged_feed(spark, data_dir, name, read) for name in FEEDS
    )


def _read_all_events(
    spark: SparkSession, data_dir: str, read: Callable = read_table
) -> DataFrame:
    parsers = {
        FEEDS[name].type: partial(FEEDS[name].parse, zone=get_time_zone(data_dir))
        for name in ROUTED_FEEDS
    }
    return drop_malformed(
        parsing.normalize_events(_read_all_feeds(spark, data_dir, read), parsers)
    )


def _summarize_by_day(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("day").agg(
        F.count("*").alias("n_events"), F.max("event_ts").alias("last_ts")
    )


def ordered_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game events from the first poll, sorted by ID within each partition."""
    increment = tables.read_incremental(spark, data_dir, GAME_EVENTS, "id", None)
    return tables.sort_increment(increment, "id").rows.select("id", "appid", "evento")


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the game events with their routing type and source label."""
    return _read_tagged_feed(spark, data_dir, GAME_EVENTS).select(
        "id", "appid", "type", "fuente"
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of all feeds, including one feed-specific column from each."""
    return _read_all_feeds(spark, data_dir).select(
        "type", "appid", "id", "object_id", "num_linea", "servidor_id"
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all feeds by type. Sensor readings have no type and pass through unchanged."""
    return _read_all_events(spark, data_dir).select(
        "type", "fuente", "appid", "event_ts"
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forum documents with only the fields written by the producer."""
    return frames.project_fields(
        read_table(spark, data_dir, FORUM_EVENTS), drop=["object_id", "arrival_ts"]
    )


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines with header rows removed."""
    return parsing.drop_header_rows(
        read_table(spark, data_dir, SERVER_LOGS), LOG_FIELDS
    ).drop("arrival_ts")


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log lines into string columns, flagging malformed lines as corrupt."""
    return parsing.parse_csv_lines(drop_header_rows(spark, data_dir), LOG_FIELDS).drop(
        "linea"
    )


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric log fields to their target types."""
    typed_df = parsing.convert_types(
        drop_malformed(parse_csv_lines(spark, data_dir)), LOG_NUMERIC_TYPES
    )
    return typed_df.select("archivo", "num_linea", *LOG_NUMERIC_TYPES)


def event_time_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse game event timestamps in the local time zone."""
    parsed_df = parsing.event_time_local(
        read_table(spark, data_dir, GAME_EVENTS),
        "fecha_evento",
        zone=get_time_zone(data_dir),
    )
    return parsed_df.select("id", *_EVENT_TIME_COLUMNS)


def event_time_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse forum event timestamps from ISO-8601 strings."""
    parsed_df = parsing.event_time_iso(
        read_table(spark, data_dir, FORUM_EVENTS), "fecha_evento"
    )
    return parsed_df.select("object_id", *_EVENT_TIME_COLUMNS)


def daily_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the game events in each daily index."""
    index_name = time.daily_index_name(GAME_EVENTS, "event_ts").alias("indice")
    return (
        events.read_feed(spark, data_dir, GAME_EVENTS)
        .groupBy(index_name)
        .agg(F.count("*").alias("n_events"))
    )


def debug_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events of all feeds to the debug tap and return the documents written."""
    scratch_dir = scratch_folder(spark)
    storage.make_folder(spark, scratch_dir)
    stream_df = _read_all_events(spark, data_dir, tables.stream_table).drop("linea")
    await_queries(
        create_temp_run(spark).start(documents.debug_tap(stream_df, scratch_dir))
    )
    return spark.read.schema("document string").text(scratch_dir)


def write_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game events to a scratch directory, partitioned by day, and return daily counts."""
    root = scratch_folder(spark)
    parsed_df = prepare_events(
        read_table(spark, data_dir, GAME_EVENTS), GAME_EVENTS, get_time_zone(data_dir)
    )
    sinks.write_daily(parsed_df, root, GAME_EVENTS, "all")
    return _summarize_by_day(daily.read_daily(spark, root, GAME_EVENTS))


def read_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the availability and row count of each monitored dataset in `data_dir`."""
    read = partial(events.RawEvents(data_dir).read, spark)
    dfs, unreachable = events.read_available(
        spark, MONITORED_DATASETS, read, "event_ts timestamp"
    )
    return dataset_counts(dfs).withColumn(
        "reachable", ~F.col("dataset").isin(unreachable)
    )


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the union of all feeds to datasets in a scratch directory and count the rows written to each."""
    root = scratch_folder(spark)
    store_tagged(
        _read_all_feeds(spark, data_dir),
        [FEEDS[name] for name in ROUTED_FEEDS],
        root,
        "all",
        get_time_zone(data_dir),
    )
    stored_df = frames.union_with_label(
        {name: daily.read_daily(spark, root, name) for name in ROUTED_FEEDS},
        "type",
        "day",
    )
    return stored_df.groupBy("dataset", "type", "day").agg(
        F.count("*").alias("n_events")
    )


def append_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sensor readings to a scratch directory as an all-or-nothing batch and return daily counts."""
    root = scratch_folder(spark)
    store_feed(
        read_table(spark, data_dir, SENSOR_READINGS),
        FEEDS[SENSOR_READINGS],
        root,
        "all",
    )
    return _summarize_by_day(daily.read_daily(spark, root, SENSOR_READINGS))


def append_tolerant(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Append the valid sensor readings to a scratch directory and count the rows per outcome."""
    root = scratch_folder(spark)
    readings.load_readings(read_table(spark, data_dir, SENSOR_READINGS), root, as_of)
    return (
        readings.count_load_outcomes(spark, root, as_of)
        .groupBy("outcome")
        .agg(F.sum("n_readings").alias("n_readings"))
    )
