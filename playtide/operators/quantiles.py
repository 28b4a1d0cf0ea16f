"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.numbers import integer_divide
from playtide.operators.joins import join_null_safe

Rank = Callable[[Column], Column]

# Bands are under 2% wide, and the whole 64-bit range needs fewer than 6,000 of them.
_BANDS_PER_LOG_UNIT = 64


def percentile_rank(percent: int) -> Rank:
    """Return a rank function for the smallest value with at least `percent`% of the group at or below it."""
    return lambda size: integer_divide(size * percent + 99, 100)


def values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's values at the given 1-based ranks, where each rank is a function of the group size.

    `histogram` has the keys, a non-null `value_col` and its `count`. Counts per logarithmic band identify the
    bands containing the requested ranks, and only those are sorted. Spark's built-in `percentile` would collect
    all of a group's distinct values in one task's memory.
    """
    magnitude = F.floor(
        F.log1p(F.abs(F.col(value_col).cast("double"))) * _BANDS_PER_LOG_UNIT
    )
    banded = histogram.withColumn(
        "_band", F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude)
    )
    group_window = Window.partitionBy(*keys)
    band_size = F.col("_size")
    rank_offset = F.col("_before")
    group_size = F.col("_total")
    bands = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_before": F.sum(band_size).over(group_window.orderBy("_band"))
                - band_size,
                "_total": F.sum(band_size).over(group_window),
            }
        )
    )
    contains_rank = F.lit(False)
    for rank in ranks.values():
        contains_rank |= rank(group_size).between(
            rank_offset + 1, rank_offset + band_size
        )
    cumulative_count = rank_offset + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    rank_aggs = [
        F.min(F.when(F.col("_reached") >= rank(group_size), F.col(value_col))).alias(
            name
        )
        for name, rank in ranks.items()
    ]
    return (
        join_null_safe(banded, bands.filter(contains_rank), [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(*rank_aggs)
    )


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact `median`, averaging the two middle values if the count is even."""
    middle_ranks = {
        "_low": percentile_rank(50),
        "_high": lambda size: integer_divide(size, 2) + 1,
    }
    middle_values = values_at_ranks(histogram, keys, value_col, middle_ranks)
    return middle_values.select(
        *keys, ((F.col("_low") + F.col("_high")) / 2).alias("median")
    )
