"""Repair daily datasets by recovering quarantined lines and rebuilding inconsistent partitions."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.time import LOCAL_ZONE
from playtide.operators.parsing import tag_source
from playtide.plans.feeds import FEEDS, parse_log_lines
from playtide.schemas import DATASETS, SERVER_LOGS, column_names
from playtide.session import run_concurrently, materialize
from playtide.sinks.daily import (
    append_missing,
    replace_day,
    stored_columns,
    write_daily,
)
from playtide.sources.daily import read_daily, read_days

# Fields of the legacy log format, before `host` and `ip_origen` were added.
LEGACY_LOG_FIELDS = ("log_id", "appid", "estado_servidor", "ping_ms", "fecha_log")
_LINE_KEY = ["archivo", "num_linea"]


def parse_legacy_logs(lines_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse legacy five-field log lines into the current schema.

    Requiring a valid ID and timestamp filters out legacy headers and truncated lines in the current format.
    """
    feed = FEEDS[SERVER_LOGS]
    valid_df = parse_log_lines(lines_df, zone, LEGACY_LOG_FIELDS).filter(
        F.isnotnull("log_id") & ~F.col("ts_parse_failed")
    )
    conformed_df = valid_df.withColumns(
        {name: F.lit(None).cast("string") for name in ("host", "ip_origen")}
    )
    return tag_source(conformed_df, feed.type, feed.fuente).select(
        *stored_columns(SERVER_LOGS)
    )


def recover_old_layout(
    quarantined_df: DataFrame, root: str, zone: str = LOCAL_ZONE
) -> int:
    """Append the legacy-format lines missing from the log dataset and return the number appended."""
    legacy_df = parse_legacy_logs(quarantined_df, zone)
    return append_missing(
        legacy_df, root, SERVER_LOGS, _LINE_KEY, among=F.isnull("host")
    )


def day_fingerprints(events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each day's row count `n` and a `checksum` that is order-independent but sensitive to duplicates."""
    # xxhash64 skips nulls, so add null flags to detect a value shifting into an adjacent null column.
    row_hash = F.xxhash64(*columns, *[F.isnull(name) for name in columns])
    return events_df.groupBy("day").agg(
        F.count("*").alias("n"), F.sum(row_hash.cast("decimal(28,0)")).alias("checksum")
    )


def compare_days(
    source_df: DataFrame, stored_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare row counts and checksums, returning `n_source`, `n_stored` and `differ` for each day in either input."""
    expected_df, actual_df = (
        day_fingerprints(df, columns).alias(name)
        for name, df in (("e", source_df), ("f", stored_df))
    )
    is_match = F.col("e.n").eqNullSafe(F.col("f.n")) & F.col("e.checksum").eqNullSafe(
        F.col("f.checksum")
    )
    return expected_df.join(actual_df, "day", "full").select(
        "day",
        F.coalesce("e.n", F.lit(0)).alias("n_source"),
        F.coalesce("f.n", F.lit(0)).alias("n_stored"),
        (~is_match).alias("differ"),
    )


def differing_days(comparison_df: DataFrame) -> list[str]:
    return [
        day
        for (day,) in comparison_df.filter("differ")
        .select(F.col("day").cast("string"))
        .collect()
    ]


def prepare_events(
    raw_df: DataFrame, dataset: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Transform a feed's raw rows into the same records that ingest would write."""
    feed = FEEDS[dataset]
    tagged_df = tag_source(raw_df, feed.type, feed.fuente) if feed.type else raw_df
    return feed.events(tagged_df, zone).select(*stored_columns(dataset))


def rebuild_days(
    raw_df: DataFrame, root: str, dataset: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Rebuild the day partitions that differ from the raw feed and return a report for every day in the feed.

    Matching partitions and those no longer covered by the feed are left untouched. Log records recovered from
    the legacy format count as part of the feed. `raw_df` should contain exactly the rows ingested so far;
    rows not yet ingested would end up duplicated.
    """
    spark = raw_df.sparkSession
    storage.make_folder(spark, f"{root}/{dataset}")
    source_df = prepare_events(raw_df, dataset, zone)
    stored_df = read_daily(spark, root, dataset)
    if dataset == SERVER_LOGS:
        recovered_df = parse_legacy_logs(raw_df, zone).join(
            stored_df.filter(F.isnull("host")), _LINE_KEY, "left_semi"
        )
        source_df = source_df.unionByName(materialize(recovered_df))
    comparison_df = compare_days(source_df, stored_df, column_names(DATASETS[dataset]))
    report_df = materialize(comparison_df.filter(F.col("n_source") > 0))
    mismatched_days = differing_days(report_df)
    if mismatched_days:
        _replace_days(
            spark, source_df.filter(F.col("day").isin(mismatched_days)), root, dataset
        )
    rebuilt_counts_df = materialize(
        read_days(spark, root, dataset, mismatched_days).groupBy("day").count()
    )
    return report_df.join(rebuilt_counts_df, "day", "left").select(
        "day",
        "n_source",
        F.col("n_stored").alias("n_before"),
        F.coalesce("count", "n_stored").alias("n_after"),
        F.col("differ").alias("rebuilt"),
    )


def _replace_days(
    spark: SparkSession, events_df: DataFrame, root: str, dataset: str
) -> None:
    """Replace day partitions, staging them all in one write so the source is scanned only once."""
    with storage.staging_folder(spark, f"{root}/{dataset}.rebuild") as staging:
        days = write_daily(
            events_df, staging, dataset, f"rebuilt-{uuid.uuid4().hex}"
        ).days
        run_concurrently(
            spark, partial(replace_day, spark, staging, root, dataset), days
        )
