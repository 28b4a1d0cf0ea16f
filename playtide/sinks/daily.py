"""Idempotent appends to datasets partitioned by day.

Each append writes its own `day=.../batch_id=...` partition for every affected day. A retry overwrites only
those partitions, so it is safe without inspecting the existing data.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.time import run_clock, utc_day
from playtide.operators.frames import project_fields
from playtide.schemas import DATASETS, column_names
from playtide.session import run_concurrently
from playtide.sources.daily import read_daily

log = logging.getLogger(__name__)


class WriteResult(NamedTuple):
    """The number of rows written and their sorted `day` partition values, formatted as in the directory names."""

    rows: int
    days: list[str]


class AppendCounts(NamedTuple):
    stored: int
    rejected: int


def write_daily(df: DataFrame, root: str, dataset: str, batch_id: str) -> WriteResult:
    """Append rows partitioned by `day`, which defaults to the UTC date of `event_ts`.

    No shuffle is needed: feeds arrive roughly in time order, so each task writes to only a few partitions.
    """
    dated_df = df if "day" in df.columns else df.withColumn("day", utc_day("event_ts"))
    observation = Observation()
    days = F.sort_array(F.collect_set("day")).cast("array<string>")
    (
        dated_df.withColumn("batch_id", F.lit(batch_id))
        .observe(observation, F.count("*").alias("rows"), days.alias("days"))
        .write.partitionBy("day", "batch_id")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(f"{root}/{dataset}", mode="overwrite")
    )
    metrics = observation.get
    log.info("%s: batch %s stored %d rows", dataset, batch_id, metrics["rows"])
    return WriteResult(metrics["rows"], metrics["days"])


def route_by_type(
    df: DataFrame, routes: Mapping[str, str], root: str, batch_id: str
) -> dict[str, int]:
    """Write each event to the dataset for its `type`, using that dataset's columns. Unmapped types are dropped."""

    def write_events(event_type: str) -> tuple[str, int]:
        dataset = routes[event_type]
        events = project_fields(
            df.filter(F.col("type") == event_type), keep=stored_columns(dataset)
        )
        return dataset, write_daily(events, root, dataset, batch_id).rows

    if len(set(routes.values())) < len(routes):
        raise ValueError(
            "each type needs a dataset of its own, or their batches would replace each other"
        )
    return dict(run_concurrently(df.sparkSession, write_events, routes))


def stored_columns(dataset: str) -> Sequence[str]:
    return [*column_names(DATASETS[dataset]), "day"]


def append_strict(
    df: DataFrame, root: str, dataset: str, is_valid: Column, batch_id: str
) -> int:
    """Append all rows and return the row count. If any row fails `is_valid`, raise and write nothing."""
    # Apply the assertion as a filter, because the optimizer would prune it as an unused column.
    validated_df = df.filter(
        F.assert_true(
            is_valid, f"{dataset} rejected a row of batch {batch_id}"
        ).isNull()
    )
    return write_daily(validated_df, root, dataset, batch_id).rows


def rejects_dataset_name(dataset: str) -> str:
    return f"{dataset}_rejects"


def append_tolerant(
    df: DataFrame, root: str, dataset: str, reject_reason: Column, as_of: datetime
) -> AppendCounts:
    """Append rows under the UTC load date, quarantining those with a non-null `reject_reason` in the rejects dataset.

    Nothing is written for empty input. `df` is evaluated more than once, so cache it if it is expensive to compute.
    """
    clock = run_clock(as_of)
    flagged_df = df.withColumns({"reason": reject_reason, "day": F.lit(clock.today)})
    is_valid = F.isnull("reason")
    counts = AppendCounts(
        *flagged_df.agg(F.count_if(is_valid), F.count("reason")).first()
    )
    if counts.stored:
        write_daily(
            flagged_df.filter(is_valid).drop("reason"), root, dataset, clock.label
        )
    if counts.rejected:
        write_daily(
            flagged_df.filter(~is_valid),
            root,
            rejects_dataset_name(dataset),
            clock.label,
        )
    log.info("%s: %d rows stored, %d rejected", dataset, *counts)
    return counts


def append_missing(
    df: DataFrame, root: str, dataset: str, keys: Sequence[str], among: Column
) -> int:
    """Append the rows whose key is not already in the dataset, and return the number written.

    Intended for backfills, where rows may already exist under any batch ID. `among` is a predicate that limits
    the scan of existing rows to those that could match.
    """
    storage.make_folder(df.sparkSession, f"{root}/{dataset}")
    existing_keys = (
        read_daily(df.sparkSession, root, dataset)
        .filter(among)
        .select(*keys)
        .distinct()
    )
    missing_df = df.join(existing_keys, list(keys), "left_anti").hint(
        "rebalance", "day"
    )
    return write_daily(missing_df, root, dataset, f"backfill-{uuid.uuid4().hex}").rows


def replace_day(
    spark: SparkSession, staging: str, root: str, dataset: str, day: str
) -> None:
    """Replace a day partition with its copy under `staging` by renaming directories, without rewriting any files.

    The replaced files are archived under `<dataset>.superseded`, where an operator can restore or delete them.
    """
    partition_path = f"{root}/{dataset}/day={day}"
    if storage.exists(spark, partition_path):
        storage.move(
            spark,
            partition_path,
            f"{root}/{dataset}.superseded/{day}-{uuid.uuid4().hex}",
        )
    storage.move(spark, f"{staging}/{dataset}/day={day}", partition_path)
