"""Deduplication, top-k selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName
from playtide.session import materialize


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, lowest: bool = False
) -> DataFrame:
    """Keep the row with the highest (or lowest) `order_by` per key. Tied rows must be exact duplicates.

    Using an aggregation reduces hot keys before the shuffle and lets Spark prune unused columns.
    """
    agg_func = F.min_by if lowest else F.max_by
    aggs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def top_k(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so a large group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    groups: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Number the rows of each non-null group by `order_by`, from `after + 1`, without moving a group to one task.

    Rows are range-partitioned and materialized, so their positions are stable even if an executor is lost. A row's
    number is its position in its partition plus the group's row count in earlier partitions.
    """
    sorted_df = df.repartitionByRange(*groups, *order_by).sortWithinPartitions(
        *groups, *order_by
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*groups, "_part").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_size")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*groups).orderBy("_part")
    ) - F.col("_size")
    offsets = partition_stats.select(
        *groups,
        "_part",
        (preceding_count + after + 1 - F.col("_first")).alias("_shift")
    )
    numbered = indexed.join(offsets, [*groups, "_part"]).withColumn(
        output_col, F.col("_id") + F.col("_shift")
    )
    return numbered.drop("_part", "_id", "_shift")
