"""Helpers for creating, unioning and projecting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def labels(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Create one row per name, for reports that must include names with no matching data."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(names)).cast("array<string>")).alias(column)
    )


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], *columns: ColumnOrName, label: str = "dataset"
) -> DataFrame:
    """Union the given columns (default: all) of several DataFrames, adding each one's name in the `label` column."""
    return union_sources(
        df.select(F.lit(name).alias(label), *(columns or ["*"]))
        for name, df in dfs.items()
    )


def project_fields(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select the `keep` columns (default: all), exclude those in `drop`, then apply `rename`."""
    selected_cols = [name for name in keep or df.columns if name not in drop]
    return df.select(*selected_cols).withColumnsRenamed(dict(rename or {}))
