"""Start streaming jobs and read their output tables by name, using the configured paths."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtide.config import Config
from playtide.plans.catalog import read_catalog
from playtide.schemas import FACTS, FORUM_EVENTS, GENRES, SENSOR_READINGS, SERVER_LOGS
from playtide.sinks.deltas import DeltaTable
from playtide.sinks.tables import Table, ensure_table
from playtide.sources.events import stream_feed, stream_feeds
from playtide.sources.tables import read_table, stream_table
from playtide.streaming import final_windows, forum, kpis, servers, windows
from playtide.streaming.runner import StreamRun

# Streams that append deltas to an output table: name -> (folder, schema, aggregates, partition column).
_TABLES = {
    "windows": (
        "windowed_activity",
        windows.COUNT_SCHEMA,
        windows.COUNT_AGGREGATES,
        "day",
    ),
    "sliding": (
        "sliding_activity",
        windows.SLIDING_SCHEMA,
        windows.SLIDING_AGGREGATES,
        "day",
    ),
    "enriched": ("enriched_windows", windows.ENRICHED_SCHEMA, None, "day"),
    "sessions": ("forum_sessions", forum.SESSION_SCHEMA, None, "day"),
    "reports": ("reports_after_errors", forum.MATCH_SCHEMA, None, "day"),
    "status": (
        "server_status",
        servers.STATUS_SCHEMA,
        servers.STATUS_AGGREGATES,
        "bucket",
    ),
    "alerts": ("degradation_alerts", servers.ALERT_SCHEMA, None, "day"),
}
_CURRENT_KPIS = "current_kpis"
ARRIVAL_ORDERED_STREAMS = ("published", "documents")
STREAMS = (*_TABLES, "kpis", *ARRIVAL_ORDERED_STREAMS)


def _get_output_table(spark: SparkSession, config: Config, name: str) -> DeltaTable:
    folder, *table_args = _TABLES[name]
    return DeltaTable(spark, f"{config.output}/{folder}", *table_args)


def build_stream_run(
    config: Config, name: str, trigger_interval: timedelta | None = None
) -> StreamRun:
    return StreamRun(f"{config.state}/streams/{name}", trigger_interval)


def build_publisher(
    spark: SparkSession, config: Config, trigger_interval: timedelta | None = None
) -> final_windows.DeadlinePublisher:
    """Build the publisher for the `published` stream."""
    return final_windows.DeadlinePublisher(
        spark, config.output, build_stream_run(config, "published", trigger_interval)
    )


def start_stream(
    spark: SparkSession,
    config: Config,
    name: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume one of `STREAMS`."""
    run = build_stream_run(config, name, trigger_interval)
    read_feed = partial(
        stream_feed,
        spark,
        config.source,
        zone=config.zone,
        max_files=config.max_files_per_batch,
    )
    read_player_feeds = partial(
        stream_feeds,
        spark,
        config.source,
        zone=config.zone,
        max_files=config.max_files_per_batch,
    )
    get_table = partial(_get_output_table, spark, config, name)
    num_buckets = config.state_buckets
    match name:
        case "windows":
            return windows.start_windowed_activity(
                read_player_feeds(), get_table(), run
            )
        case "sliding":
            return windows.start_sliding_activity(read_player_feeds(), get_table(), run)
        case "enriched":
            load_catalog = partial(read_catalog, spark, config.warehouse)
            return windows.start_enriched_activity(
                read_player_feeds(), load_catalog, get_table(), run, config.top_k
            )
        case "sessions":
            return forum.start_sessions(read_feed(FORUM_EVENTS), get_table(), run)
        case "reports":
            return forum.start_report_matching(
                read_feed(FORUM_EVENTS), read_feed(SERVER_LOGS), get_table(), run
            )
        case "status":
            return servers.start_server_status(
                read_feed(SENSOR_READINGS), get_table(), run, num_buckets
            )
        case "alerts":
            return servers.start_degradation_alerts(
                read_feed(SENSOR_READINGS), get_table(), run
            )
        case "kpis":
            if not isinstance(config.warehouse, str):
                raise ValueError(
                    "facts can be streamed from a folder, but not from a database"
                )
            facts = stream_table(
                spark, config.warehouse, FACTS, config.max_files_per_batch
            )
            load_genres = partial(read_table, spark, config.warehouse, GENRES)
            kpi_table = ensure_table(
                spark, f"{config.output}/{_CURRENT_KPIS}", kpis.KPI_SCHEMA
            )
            return kpis.start_current_kpis(
                facts, load_genres, kpi_table, run, num_buckets
            )
        case "published":
            return build_publisher(spark, config, trigger_interval).start(
                read_player_feeds()
            )
        case "documents":
            return forum.start_dedup(
                read_feed(FORUM_EVENTS), config.output, run, num_buckets
            )
    raise ValueError(f"unknown stream {name!r}; choose from {STREAMS}")


def read_stream_output(spark: SparkSession, config: Config, name: str) -> DataFrame:
    """Read the current output of one of `STREAMS`, dropping columns used only for storage layout."""
    if name == "published":
        return build_publisher(spark, config).published().drop("day", "batch_id")
    if name == "documents":
        return forum.read_stored_documents(spark, config.output).drop("batch_id")
    if name == "kpis":
        return Table(spark, f"{config.output}/{_CURRENT_KPIS}", kpis.KPI_SCHEMA).read()
    table = _get_output_table(spark, config, name)
    return table.read().drop(table.partition_by)
