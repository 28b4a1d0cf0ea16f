"""Health check job: checks the growth and freshness of five datasets and today's KPI run, then saves a report."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.config import Config
from playtide.functions.time import MINUTE, RunClock, run_clock
from playtide.kpi.summary import read_summary_table
from playtide.operators.frames import empty_frame, union_sources
from playtide.quality import checks
from playtide.session import run_concurrently
from playtide.sinks.daily import write_daily
from playtide.sources.daily import read_batch
from playtide.sources.events import EventSource, StoredEvents, try_read_datasets

log = logging.getLogger(__name__)

CHECK_PERIOD = 10 * MINUTE

COUNTS_TABLE = "quality_counts"
VERDICTS_TABLE = "quality_verdicts"
REPORTS_TABLE = "quality_reports"
_SAVED_COUNTS_SCHEMA = "dataset string, saved_count bigint"


class QualityGateError(RuntimeError):
    """Raised when a run reaches the failure threshold. The report has already been saved."""


class HealthCheckResult(NamedTuple):
    """A run's stored verdicts and its report."""

    verdicts: DataFrame
    n_problems: int
    report: str
    failed: bool


def observed_stats(
    spark: SparkSession, source: EventSource, datasets: Sequence[str], clock: RunClock
) -> DataFrame:
    """Return each dataset's row count and latest event time for this run, or nulls if it is unreachable."""
    stats = try_read_datasets(spark, datasets, partial(source.census, spark))

    def build_stats_struct(dataset: str) -> Column:
        n_events, latest_us = (
            F.lit(metric).cast("bigint") for metric in stats[dataset] or (None, None)
        )
        fields = {
            "dataset": F.lit(dataset),
            "conteo_actual": n_events,
            "latest_ts": F.timestamp_micros(latest_us),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.array(*map(build_stats_struct, datasets))),
        F.lit(clock.as_of).alias("run_ts"),
    )


def track_counts(current_df: DataFrame, state_path: str, clock: RunClock) -> DataFrame:
    """Save this run's stats with the previous run's counts and return the saved rows.

    Each run writes its own partition and compares only against earlier ones, so a retry never compares against
    itself. An unreachable dataset's previous count is carried forward.
    """
    return _save(
        _compare_with_previous_counts(current_df, state_path, clock),
        state_path,
        COUNTS_TABLE,
        clock,
    )


def _compare_with_previous_counts(
    current_df: DataFrame, state_path: str, clock: RunClock
) -> DataFrame:
    joined_df = checks.join_previous_counts(
        current_df, _read_previous_counts(current_df.sparkSession, state_path, clock)
    )
    return joined_df.withColumn(
        "saved_count", F.coalesce("conteo_actual", "conteo_anterior")
    )


def _read_previous_counts(
    spark: SparkSession, state_path: str, clock: RunClock
) -> DataFrame:
    table_path = f"{state_path}/{COUNTS_TABLE}"
    for day in reversed(storage.partition_values(spark, table_path, "day")):
        batch_ids = storage.partition_values(
            spark, f"{table_path}/day={day}", "batch_id"
        )
        earlier_ids = [batch_id for batch_id in batch_ids if batch_id < clock.label]
        if earlier_ids:
            return read_batch(
                spark,
                state_path,
                COUNTS_TABLE,
                day,
                earlier_ids[-1],
                _SAVED_COUNTS_SCHEMA,
            )
    return empty_frame(spark, _SAVED_COUNTS_SCHEMA)


def _save(df: DataFrame, root: str, dataset: str, clock: RunClock) -> DataFrame:
    """Write a run's small output to a single file and read it back."""
    write_daily(
        df.withColumn("day", F.lit(clock.today)).coalesce(1), root, dataset, clock.label
    )
    return read_batch(
        df.sparkSession, root, dataset, clock.today, clock.label, df.schema.toDDL()
    )


def check_health(
    spark: SparkSession,
    config: Config,
    as_of: datetime | None = None,
    events: EventSource | None = None,
) -> HealthCheckResult:
    """Run all checks and save the counts, verdicts and report. Does not raise if the quality gate fails.

    Args:
        events: source of the datasets; defaults to the stored output of the other jobs.
    """
    clock = run_clock(as_of)
    current_df = observed_stats(
        spark,
        events or StoredEvents(config.output, config.state),
        checks.MONITORED_DATASETS,
        clock,
    )
    stats = _compare_with_previous_counts(current_df, config.state, clock)
    batch_verdict = checks.check_batch_ran(
        read_summary_table(spark, config.output).read([clock.today]), clock.today
    )
    check_results = [
        checks.check_growth(stats),
        checks.check_freshness(stats, config.max_age_minutes),
        batch_verdict,
    ]
    results_df = union_sources(check_results).withColumn("run_ts", F.lit(clock.as_of))
    outputs = [
        (results_df, config.output, VERDICTS_TABLE),
        (stats, config.state, COUNTS_TABLE),
    ]
    verdicts, _ = run_concurrently(spark, lambda output: _save(*output, clock), outputs)
    # A run has only a few verdicts, so coalesce to one partition to aggregate without a shuffle.
    report = checks.quality_report(
        checks.quality_problems(verdicts.coalesce(1)).coalesce(1)
    )
    row = _save(
        checks.quality_gate(report, config.fail_at), config.output, REPORTS_TABLE, clock
    ).first()
    log.log(
        logging.WARNING if row.n_problems else logging.INFO,
        "health at %s: %s",
        clock.as_of,
        row.report,
    )
    return HealthCheckResult(verdicts, row.n_problems, row.report, row.failed)


def run_quality_checks(
    spark: SparkSession,
    config: Config,
    as_of: datetime | None = None,
    events: EventSource | None = None,
) -> HealthCheckResult:
    """Run the health check and enforce the quality gate.

    Raises:
        QualityGateError: if there are `config.fail_at` or more problems. The report is saved first.
    """
    result = check_health(spark, config, as_of, events)
    if result.failed:
        raise QualityGateError(
            f"{result.n_problems} data-quality problems: {result.report}"
        )
    return result
