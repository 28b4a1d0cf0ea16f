"""Readers for daily datasets, partitioned as `root/dataset/day=.../batch_id=.../`."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtide import storage
from playtide.functions.time import day_sort_key
from playtide.operators.frames import empty_frame
from playtide.schemas import DATASETS


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Iterable
) -> DataFrame:
    """Read the given partitions. Unlike a partition filter, this avoids listing files in the other partitions."""
    selected = {str(value) for value in values}
    paths = [
        f"{path}/{column}={value}"
        for value in storage.partition_values(spark, path, column)
        if value in selected
    ]
    if not paths:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


def daily_schema(dataset: str, schema: str | None = None) -> str:
    """Return a dataset's DDL schema: its data columns followed by its partition columns."""
    return f"{schema or DATASETS[dataset]}, day date, batch_id string"


def read_days(
    spark: SparkSession,
    root: str,
    dataset: str,
    days: Iterable[date | str],
    schema: str | None = None,
) -> DataFrame:
    """Read the given day partitions of a dataset, skipping any that do not exist."""
    return read_partitions(
        spark, f"{root}/{dataset}", daily_schema(dataset, schema), "day", days
    )


def read_daily(
    spark: SparkSession,
    root: str,
    dataset: str,
    since: date | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read all day partitions of a dataset, or only those on or after `since`.

    Raises:
        FileNotFoundError: if the dataset directory does not exist. An empty directory is read as an empty dataset.
    """
    path = f"{root}/{dataset}"
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    if since is None:
        return spark.read.schema(daily_schema(dataset, schema)).parquet(path)
    days = [
        day
        for day in storage.partition_values(spark, path, "day")
        if day_sort_key(day) >= day_sort_key(since)
    ]
    return read_days(spark, root, dataset, days, schema)


def get_daily_fingerprints(
    spark: SparkSession, root: str, dataset: str
) -> dict[str, list[int]]:
    """Return each day partition's fingerprint, which changes whenever the partition's files change."""
    path = f"{root}/{dataset}"
    return {
        day: storage.footprint(spark, f"{path}/day={day}")
        for day in storage.partition_values(spark, path, "day")
    }


def read_batch(
    spark: SparkSession,
    root: str,
    dataset: str,
    day: date | str,
    batch_id: str,
    schema: str | None = None,
) -> DataFrame:
    """Read the rows that one batch wrote for one day, without the partition columns."""
    schema = schema or DATASETS[dataset]
    path = f"{root}/{dataset}/day={day}/batch_id={batch_id}"
    return (
        spark.read.schema(schema).parquet(path)
        if storage.exists(spark, path)
        else empty_frame(spark, schema)
    )
