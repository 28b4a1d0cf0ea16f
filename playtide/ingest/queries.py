"""Predefined ingest runs over a directory of tables. Each writes to a scratch directory and returns its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.config import scratch_config
from playtide.functions.time import daily_index_name
from playtide.ingest import polling, readings, repair, streams, tap
from playtide.operators.frames import project_fields, union_with_label, union_sources
from playtide.period import NOW
from playtide.plans.feeds import ROUTED_FEEDS
from playtide.schemas import (
    GAME_EVENTS,
    LOG_QUARANTINE,
    SENSOR_INDEX,
    SENSOR_READINGS,
    SERVER_LOGS,
)
from playtide.session import scratch_folder
from playtide.sources.daily import read_daily
from playtide.sources.events import stream_feed
from playtide.sources.tables import read_table, get_time_zone
from playtide.streaming.runner import StreamRun, await_queries

_LOG_RECORD_COLUMNS = (
    "log_id",
    "appid",
    "host",
    "ip_origen",
    "estado_servidor",
    "ping_ms",
    "event_ts",
)


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the game, forum and log feeds, and summarize each stored dataset by day."""
    config = scratch_config(spark, data_dir)
    streams.run_ingest(spark, config)
    stored_dfs = {feed: read_daily(spark, config.output, feed) for feed in ROUTED_FEEDS}
    return (
        union_with_label(
            stored_dfs, "day", "type", "fuente", "appid", "event_ts", "ts_parse_failed"
        )
        .groupBy("dataset", "day", "type", "fuente")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if("ts_parse_failed").alias("n_time_failed"),
            F.count_distinct("appid").alias("n_games"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def ingest_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the server logs and return all non-header lines, with quarantined lines flagged as `corrupt`."""
    config = scratch_config(spark, data_dir)
    streams.run_ingest(spark, config, [SERVER_LOGS])
    valid_df = read_daily(spark, config.output, SERVER_LOGS).withColumn(
        "corrupt", F.lit(False)
    )
    quarantined_df = read_daily(spark, config.output, LOG_QUARANTINE).select(
        "archivo", "num_linea"
    )
    lines_df = union_sources(
        [valid_df, quarantined_df.withColumn("corrupt", F.lit(True))]
    )
    return lines_df.select(
        "archivo",
        "num_linea",
        "corrupt",
        *_LOG_RECORD_COLUMNS,
        "ts_parse_failed",
        "day",
    )


def ingest_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor readings and return the stored rows with their daily index name."""
    config = scratch_config(spark, data_dir)
    streams.run_ingest(spark, config, [SENSOR_READINGS])
    stored_df = project_fields(
        read_daily(spark, config.output, SENSOR_READINGS), drop=["batch_id"]
    )
    return stored_df.withColumn("indice", daily_index_name(SENSOR_INDEX, "event_ts"))


def event_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three routed feeds to the event tap in a single query and return the documents written."""
    scratch_dir = scratch_folder(spark)
    storage.make_folder(spark, f"{scratch_dir}/tap")
    feed_streams = {feed: stream_feed(spark, data_dir, feed) for feed in ROUTED_FEEDS}
    await_queries(
        tap.start_event_tap(
            feed_streams, f"{scratch_dir}/tap", StreamRun(f"{scratch_dir}/state")
        )
    )
    return spark.read.schema(tap.TAP_SCHEMA).parquet(f"{scratch_dir}/tap")


def append_sensors_tolerant(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Bulk-load the sensor readings and count the stored and rejected rows per server."""
    root = scratch_folder(spark)
    readings.load_readings(read_table(spark, data_dir, SENSOR_READINGS), root, as_of)
    return readings.count_load_outcomes(spark, root, as_of)


def recover_legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy five-field log lines to the current schema, write them and return the stored records."""
    root = scratch_folder(spark)
    repair.recover_old_layout(
        read_table(spark, data_dir, SERVER_LOGS), root, get_time_zone(data_dir)
    )
    return read_daily(spark, root, SERVER_LOGS).select(
        "archivo", "num_linea", *_LOG_RECORD_COLUMNS, "day"
    )


def cursor_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game events that an ID cursor would skip when polling every ten seconds."""
    return polling.cursor_missed_rows(read_table(spark, data_dir, GAME_EVENTS))
