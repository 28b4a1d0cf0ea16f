"""Row count reconciliation for monitored ingest: each input row is stored, quarantined, or dropped as a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.time import HOUR, floor_time, utc_day
from playtide.ingest.tap import TAP_SCHEMA, to_tap_documents
from playtide.operators.frames import union_with_label, union_sources
from playtide.plans.feeds import FEEDS, LOG_FIELDS, ROUTED_FEEDS
from playtide.schemas import (
    DATASETS,
    FORUM_EVENTS,
    FORUM_QUARANTINE,
    LOG_QUARANTINE,
    SERVER_LOGS,
)
from playtide.sinks.daily import write_daily
from playtide.sinks.tables import replace_table
from playtide.sources.daily import read_days

TAP = "event_tap"
INTAKE = "ingest_intake"
LEDGER = "ingest_ledger"
_TAP_WITH_ARRIVAL_SCHEMA = f"{TAP_SCHEMA}, arrival_ts timestamp"
_INTAKE_SCHEMA = "arrival_ts timestamp, n_read bigint, n_headers bigint"
_QUARANTINES = {SERVER_LOGS: LOG_QUARANTINE, FORUM_EVENTS: FORUM_QUARANTINE}
_COUNT_COLUMNS = (
    "n_read",
    "n_headers",
    "n_quarantined",
    "n_stored",
    "n_time_failed",
    "n_tapped",
)


def monitor_batch(
    raw_df: DataFrame, feed: str, root: str, batch_id: str, zone: str
) -> None:
    """Write a batch's tap events and hourly input counts. Both are partitioned by batch, so retries are idempotent."""
    documents_df = to_tap_documents(
        {feed: FEEDS[feed].events(raw_df, zone)}, "arrival_ts"
    )
    write_daily(documents_df, f"{root}/{TAP}", feed, batch_id)
    is_header = (
        F.col("linea").eqNullSafe(",".join(LOG_FIELDS))
        if feed == SERVER_LOGS
        else F.lit(False)
    )
    by_hour = raw_df.groupBy(floor_time("arrival_ts", HOUR).alias("arrival_ts"))
    counts_df = by_hour.agg(
        F.count("*").alias("n_read"), F.count_if(is_header).alias("n_headers")
    )
    write_daily(
        counts_df.withColumn("day", utc_day("arrival_ts")),
        f"{root}/{INTAKE}",
        feed,
        batch_id,
    )


def write_ledger(
    spark: SparkSession, root: str, feeds: Sequence[str] = ROUTED_FEEDS
) -> DataFrame:
    """Write and return row counts per `dataset` and `arrival_hour`. All counts come from persisted output."""

    def read_all_days(base_path: str, dataset: str, schema: str) -> DataFrame:
        return read_days(
            spark,
            base_path,
            dataset,
            storage.partition_values(spark, f"{base_path}/{dataset}", "day"),
            schema,
        )

    def build_entries(feed: str) -> DataFrame:
        stored_counters = {
            "n_stored": F.lit(1),
            "n_time_failed": F.col("ts_parse_failed").cast("int"),
        }
        dfs = [
            read_all_days(f"{root}/{INTAKE}", feed, _INTAKE_SCHEMA).withColumn(
                "n_quarantined", F.lit(0)
            ),
            read_all_days(root, feed, DATASETS[feed]).withColumns(stored_counters),
            read_all_days(f"{root}/{TAP}", feed, _TAP_WITH_ARRIVAL_SCHEMA).withColumn(
                "n_tapped", F.lit(1)
            ),
        ]
        if quarantine := _QUARANTINES.get(feed):
            dfs.append(
                read_all_days(root, quarantine, DATASETS[quarantine]).withColumn(
                    "n_quarantined", F.lit(1)
                )
            )
        return union_sources(dfs).select(
            floor_time("arrival_ts", HOUR).alias("arrival_hour"), *_COUNT_COLUMNS
        )

    by_hour = union_with_label({feed: build_entries(feed) for feed in feeds}).groupBy(
        "dataset", "arrival_hour"
    )
    return replace_table(
        by_hour.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        ),
        f"{root}/{LEDGER}",
    )
