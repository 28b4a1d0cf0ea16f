"""Order-dependent operators over per-key time series.

A window partitioned only by key sorts a hot key's whole history in one task. These operators split each key into
time slices that are processed in parallel and exchange only a fixed amount of data each. Keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions import with_pushdown_barrier
from playtide.functions.time import MINUTE, to_micros, micros_between, time_slot
from playtide.operators.frames import union_sources
from playtide.operators.joins import lookup_join, salt_hot_keys

# Gives about 1,000 slices per key per week.
SLICE_WIDTH = 10 * MINUTE


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the key's preceding row, or null for its first row.

    `order_by` must start with the time column and be unique within a key.
    """
    current = F.struct(*value_cols)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced = df.withColumn("_slice", time_slot(order_by[0], width)).withColumns(
        {
            "previous": F.lag(current).over(slice_window),
            "_followed": F.lead(order_by[0]).over(slice_window).isNotNull(),
        }
    )
    # Only the first and last row of each slice go into the key's cross-slice window partition.
    is_interior = F.col("previous").isNotNull() & F.col("_followed")
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("_slice"))
    ).orderBy(*order_by)
    filled = sliced.withColumn(
        "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
    )
    return filled.drop("_slice", "_followed")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    width: timedelta = SLICE_WIDTH,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each of `value_cols` with its running maximum per key. `time_col` must be unique within a key."""
    sliced = df.withColumn("_slice", with_pushdown_barrier(time_slot(time_col, width)))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = F.struct(
        *[F.max(name).over(preceding_window).alias(name) for name in value_cols]
    ).alias("_in")
    slice_maxima = sliced.groupBy(*keys, "_slice").agg(
        *[F.max(name).alias(name) for name in value_cols]
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    return (
        sliced.join(
            slice_maxima.select(*keys, "_slice", preceding_maxima), [*keys, "_slice"]
        )
        .withColumns(
            {
                name: F.greatest(F.col("_in")[name], F.max(name).over(running_window))
                for name in value_cols
            }
        )
        .select(*df.columns)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta | None = None,
    width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before it, within `tolerance`.

    Unmatched left rows get nulls. Timestamp ties on the right are broken by the remaining columns in ascending
    order. Both sides are reduced to distinct timestamps on one timeline, so the cost is a sort rather than a
    Cartesian product. `left` is read three times, so materialize it if it is expensive to compute.
    """
    payload_cols = [
        right_time_col,
        *(name for name in right.columns if name not in (*keys, right_time_col)),
    ]
    left_times = left.select(*keys, left_time_col, F.col(left_time_col).alias("_asked"))
    candidates = right.select(
        *keys,
        F.col(right_time_col).alias(left_time_col),
        F.struct(*payload_cols).alias("_match")
    )
    timeline = (
        union_sources([left_times, candidates])
        .groupBy(*keys, left_time_col)
        .agg(F.max("_asked").alias("_asked"), F.min("_match").alias("_match"))
    )
    forward_filled = running_max(
        timeline, keys, left_time_col, ["_asked", "_match"], width
    )
    matches = forward_filled.filter(F.col("_asked") == F.col(left_time_col)).select(
        *keys, left_time_col, "_match.*"
    )
    if tolerance is not None:
        matches = matches.filter(
            micros_between(right_time_col, left_time_col) <= to_micros(tolerance)
        )
    join_keys = [*keys, left_time_col]
    return lookup_join(
        left, matches, join_keys, salt=salt_hot_keys(left, join_keys, by=left.columns)
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    ahead: bool = False,
) -> DataFrame:
    """Add rolling sums (0 if empty) and maxima per key over the `duration` before each row, or after it if `ahead`.

    Both bounds are inclusive. Time is split into blocks of length `duration`, so every window is a suffix of one
    block plus a prefix of the next. Each row is copied one block forward, and two running aggregates compute both
    parts. The cost per row is constant regardless of event density, whereas a range frame re-aggregates each window.
    """
    sums, maxima = sums or {}, maxima or {}
    duration_micros = to_micros(duration)
    is_copy = F.col("_echo")
    has_value = F.lit(False)
    for name in (*sums, *maxima):
        has_value |= F.col(name).isNotNull()
    position = -F.unix_micros(time_col) if ahead else F.unix_micros(time_col)
    exploded = (
        df.withColumns({**sums, **maxima})
        .withColumn("_echo", F.explode(F.lit([False, True])))
        .filter(~is_copy | has_value)
        .withColumn("_at", position + F.when(is_copy, duration_micros).otherwise(0))
        .withColumn("_block", F.col("_at") - F.pmod("_at", F.lit(duration_micros)))
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_at")
    suffix_window = block_window.orderBy(F.desc("_at"))

    def build_partial_aggs(
        agg_func: Callable[[Column], Column], name: str
    ) -> list[Column]:
        value = F.col(name)
        return [
            agg_func(F.when(~is_copy, value)).over(prefix_window),
            agg_func(F.when(is_copy, value)).over(suffix_window),
        ]

    rolling_sums = {
        name: sum(
            F.coalesce(part, F.lit(0)) for part in build_partial_aggs(F.sum, name)
        )
        for name in sums
    }
    rolling_maxima = {
        name: F.greatest(*build_partial_aggs(F.max, name)) for name in maxima
    }
    return (
        exploded.withColumns(rolling_sums | rolling_maxima)
        .filter(~is_copy)
        .drop("_echo", "_at", "_block")
    )
