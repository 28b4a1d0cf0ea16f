"""Health check rules. DataFrames include `run_ts`, so the same rules apply to a single run or a full history."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName, as_column
from playtide.functions.time import MINUTE, age_minutes, to_micros, micros_between
from playtide.kpi.summary import count_for_date
from playtide.operators.frames import union_with_label, union_sources
from playtide.schemas import ENRICHED_ACTIVITY, FEED_NAMES, KPI_SUMMARY

MONITORED_DATASETS = (*FEED_NAMES, ENRICHED_ACTIVITY)

# Check name -> message heading, in report order.
CHECK_HEADINGS = {"growth": "CONTEO", "freshness": "FRESCURA", "batch": "BATCH"}


def dataset_stats(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `conteo_actual` and `latest_ts` per `dataset` in a single scan. Empty datasets also get a row."""
    agg_exprs = (
        F.count("*").alias("conteo_actual"),
        F.max("event_ts").alias("latest_ts"),
    )
    return union_with_label({name: df.agg(*agg_exprs) for name, df in datasets.items()})


def dataset_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    return dataset_stats(datasets).select("dataset", "conteo_actual")


def latest_event_time(datasets: Mapping[str, DataFrame]) -> DataFrame:
    return dataset_stats(datasets).select("dataset", "latest_ts")


def join_previous_counts(current_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add each dataset's `saved_count` as `conteo_anterior`, defaulting to 0."""
    previous_df = state_df.select(
        "dataset", F.col("saved_count").alias("conteo_anterior")
    )
    return current_df.join(previous_df, "dataset", "left").fillna(
        0, ["conteo_anterior"]
    )


def check_growth(stats: DataFrame) -> DataFrame:
    """A dataset passes if it grew or had no rows before. A null `conteo_actual` means that it is unreachable."""
    previous = F.col("conteo_anterior")
    current = F.col("conteo_actual")
    status = (
        F.when(current.isNull(), "unreachable")
        .when(current > previous, "growing")
        .when(current == previous, "unchanged")
        .otherwise("shrunk")
    )
    return stats.select(
        *_verdict_columns(
            "growth",
            current.isNotNull() & ((current > previous) | (previous == 0)),
            status,
        ),
        F.when(current.isNotNull(), previous).alias("conteo_anterior"),
        "conteo_actual",
    )


def is_recent(ts: ColumnOrName, as_of: ColumnOrName, max_minutes: int) -> Column:
    """Return whether the unrounded age of `ts` is at most `max_minutes`. Future timestamps pass."""
    return micros_between(ts, as_of) <= to_micros(max_minutes * MINUTE)


def check_freshness(
    stats: DataFrame, max_minutes: int = 30, keep: Sequence[str] = ()
) -> DataFrame:
    """Check that each dataset's latest event is at most `max_minutes` old at the time of the run."""
    status = (
        F.when(F.isnull("conteo_actual"), "unreachable")
        .when(F.isnull("latest_ts"), "empty")
        .when(is_recent("latest_ts", "run_ts", max_minutes), "fresh")
        .otherwise("stale")
    )
    age = age_minutes("latest_ts", "run_ts").alias("antiguedad_min")
    return stats.select(
        *_verdict_columns("freshness", status == "fresh", status),
        "latest_ts",
        age,
        *keep,
    )


def check_batch_ran(summary: DataFrame, run_date: date) -> DataFrame:
    """Return a single verdict that passes if the KPI summary has rows for `run_date`."""
    has_rows = F.col("filas_hoy") > 0
    return count_for_date(summary, run_date).select(
        F.lit("batch").alias("check_name"),
        F.lit(KPI_SUMMARY).alias("dataset"),
        has_rows.alias("ok"),
        F.when(has_rows, "ran").otherwise("missing").alias("status"),
        "filas_hoy",
    )


def _verdict_columns(
    check_name: str, passed: Column, status: Column
) -> list[ColumnOrName]:
    return [
        "run_ts",
        F.lit(check_name).alias("check_name"),
        "dataset",
        passed.alias("ok"),
        status.alias("status"),
    ]


def problem_message(
    check_name: ColumnOrName, dataset: ColumnOrName, status: ColumnOrName
) -> Column:
    """Format a report message, such as `FRESCURA — eventos_foro: stale`."""
    headings = F.map_from_arrays(
        F.lit(list(CHECK_HEADINGS)), F.lit(list(CHECK_HEADINGS.values()))
    )
    return F.format_string(
        "%s — %s: %s", headings[as_column(check_name)], dataset, status
    )


def join_problems(messages: Column) -> Column:
    """Concatenate an array of messages into a report string, or return "OK" if there are none."""
    return F.when(F.array_size(messages) > 0, F.array_join(messages, "; ")).otherwise(
        "OK"
    )


def quality_problems(
    verdicts: DataFrame,
    datasets: Sequence[str] = MONITORED_DATASETS,
    need_batch: bool = True,
) -> DataFrame:
    """Add each verdict's `position` in the report and, unless it passed, its `problem` message.

    If `need_batch` is set, add a failed KPI batch verdict to any run that has no batch verdict.
    """
    if need_batch:
        runs = verdicts.groupBy("run_ts").agg(
            F.bool_or(F.col("check_name") == "batch").alias("ok")
        )
        missing_batch_cols = {
            "check_name": F.lit("batch"),
            "dataset": F.lit(KPI_SUMMARY),
            "status": F.lit("missing"),
        }
        verdicts = union_sources(
            [verdicts, runs.filter(~F.col("ok")).withColumns(missing_batch_cols)]
        )
    check_position = F.array_position(F.lit(list(CHECK_HEADINGS)), F.col("check_name"))
    dataset_position = F.array_position(F.lit(list(datasets)), F.col("dataset"))
    return verdicts.withColumns(
        {
            "position": (check_position - 1) * len(datasets)
            + F.greatest(dataset_position, F.lit(1)),
            "problem": F.when(
                ~F.col("ok").eqNullSafe(True),
                problem_message("check_name", "dataset", "status"),
            ),
        }
    )


def quality_report(problems: DataFrame) -> DataFrame:
    """Return `n_problems` and the `report` per run. A run has at most two messages per dataset, plus one for batch."""
    messages = F.sort_array(
        F.collect_list(F.when(F.isnotnull("problem"), F.struct("position", "problem")))
    )
    return problems.groupBy("run_ts").agg(
        F.count("problem").cast("int").alias("n_problems"),
        join_problems(messages["problem"]).alias("report"),
    )


def quality_gate(report: DataFrame, failure_threshold: int = 2) -> DataFrame:
    """Add the `failed` flag. Counts problems, not datasets, so one feed that is both unchanged and stale fails a run."""
    return report.withColumn("failed", F.col("n_problems") >= failure_threshold)
