"""Run-length encoding of each key's readings by state (gaps and islands).

Runs are first computed within time slices, in parallel. Only fragments at a slice boundary, at most two per
slice, are then merged per key. Merged runs are themselves valid fragments, so a streaming job can store each
day's runs and merge across days later.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtide.functions.time import to_micros, micros_between, time_slot
from playtide.operators.timeline import SLICE_WIDTH


@dataclass(frozen=True)
class StateRuns:
    """Groups consecutive readings with the same `state` into runs, using null-safe equality.

    A run has `start_ts`, `end_ts`, `n_readings`, `next_ts` (the time of the key's next reading, if known) and
    `edge` (whether readings outside the processed time range could change it).

    Attributes:
        gap: maximum time between consecutive readings in a run; unlimited by default.
        maxima: columns whose maximum is computed for each run.
        head: number of leading reading timestamps to keep in each run's `head` array.
    """

    keys: Sequence[str]
    state: str
    gap: timedelta | None = None
    maxima: Sequence[str] = ()
    head: int = 0

    def find(
        self, readings: DataFrame, time_col: str, width: timedelta = SLICE_WIDTH
    ) -> DataFrame:
        """Find the runs in `readings`, which must have one row per key and timestamp."""
        return self.stitch(self._fragments(readings, time_col, width))

    def stitch(self, fragments: DataFrame) -> DataFrame:
        """Merge fragments from non-overlapping time ranges into complete runs."""
        window = Window.partitionBy(*self.keys, "_apart").orderBy("start_ts")
        continues_run = F.lag("next_ts").over(window).isNull() & self._follows(
            "end_ts", "start_ts", window
        )
        with_run_ids = (
            fragments.withColumn("_apart", F.when(~F.col("edge"), F.col("start_ts")))
            .withColumns(
                {
                    "_opening": F.when(continues_run, None).otherwise(
                        F.col("start_ts")
                    ),
                    "_first": F.lag("start_ts").over(window).isNull(),
                    "_next": F.coalesce("next_ts", F.lead("start_ts").over(window)),
                }
            )
            .withColumn("_run", F.max("_opening").over(window))
        )
        head_timestamps = F.slice(
            F.sort_array(F.flatten(F.collect_list("head"))), 1, self.head
        )
        return (
            with_run_ids.groupBy(*self.keys, "_apart", "_run", self.state)
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("n_readings").alias("n_readings"),
                F.max_by("_next", "start_ts").alias("next_ts"),
                F.bool_or(F.col("edge") & (F.col("_first") | F.isnull("_next"))).alias(
                    "edge"
                ),
                *self._extras(head_timestamps),
            )
            .drop("_apart", "_run")
        )

    def _fragments(
        self, readings: DataFrame, time_col: str, width: timedelta
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys, "_slice").orderBy(time_col)
        with_run_ids = (
            readings.withColumn("_slice", time_slot(time_col, width))
            .withColumns(
                {
                    "_place": F.row_number().over(window),
                    "_continues": self._follows(time_col, time_col, window),
                    "_next": F.lead(time_col).over(window),
                }
            )
            .withColumn(
                "_run",
                F.max(
                    F.when(F.col("_continues"), None).otherwise(F.col("_place"))
                ).over(window),
            )
        )
        offset = F.col("_place") - F.col("_run")
        head_timestamps = F.array_compact(
            F.array(
                *[F.max(F.when(offset == n, F.col(time_col))) for n in range(self.head)]
            )
        )
        return (
            with_run_ids.groupBy(*self.keys, "_slice", "_run", self.state)
            .agg(
                F.min(time_col).alias("start_ts"),
                F.max(time_col).alias("end_ts"),
                F.count("*").alias("n_readings"),
                F.max_by("_next", time_col).alias("next_ts"),
                *self._extras(head_timestamps),
            )
            .withColumn("edge", (F.col("_run") == 1) | F.isnull("next_ts"))
            .drop("_slice", "_run")
        )

    def _follows(self, end_col: str, start_col: str, window: WindowSpec) -> Column:
        same_state = F.col(self.state).eqNullSafe(F.lag(self.state).over(window))
        gap_micros = micros_between(F.lag(end_col).over(window), start_col)
        return same_state & (
            gap_micros.isNotNull()
            if self.gap is None
            else gap_micros <= to_micros(self.gap)
        )

    def _extras(self, head_timestamps: Column) -> list[Column]:
        max_aggs = [F.max(name).alias(name) for name in self.maxima]
        return [*max_aggs, head_timestamps.alias("head")] if self.head else max_aggs
