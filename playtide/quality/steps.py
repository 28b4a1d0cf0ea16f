"""Individual health check steps, each run over full tables so that its output can be inspected."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions import time
from playtide.kpi.steps import kpi_summary
from playtide.period import NOW, TODAY
from playtide.quality import checks, health, history
from playtide.quality.queries import CHECK_RUNS
from playtide.schemas import FEED_NAMES
from playtide.session import scratch_folder
from playtide.sources.events import RawEvents, read_feeds


def _stats_as_of(spark: SparkSession, data_dir: str, run_ts: datetime) -> DataFrame:
    return health.observed_stats(
        spark,
        RawEvents(data_dir, arrived_by=run_ts),
        FEED_NAMES,
        time.run_clock(run_ts),
    )


def _all_verdicts(
    spark: SparkSession, data_dir: str, runs: time.Schedule = CHECK_RUNS
) -> DataFrame:
    return history.verdict_history(read_feeds(spark, data_dir), runs)


def _all_problems(
    spark: SparkSession, data_dir: str, runs: time.Schedule = CHECK_RUNS
) -> DataFrame:
    return checks.quality_problems(
        _all_verdicts(spark, data_dir, runs), FEED_NAMES, need_batch=False
    )


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each feed."""
    return checks.dataset_counts(read_feeds(spark, data_dir))


def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest event time."""
    return checks.latest_event_time(read_feeds(spark, data_dir))


def age_minutes(spark: SparkSession, data_dir: str, as_of: datetime = NOW) -> DataFrame:
    """Return the age of each feed's latest event in minutes."""
    age = time.age_minutes("latest_ts", F.lit(as_of)).alias("antiguedad_min")
    return latest_event_time(spark, data_dir).select("dataset", age)


def join_previous_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Join each feed's count at `as_of` with its count one check period earlier."""
    state_df = _stats_as_of(
        spark, data_dir, as_of - health.CHECK_PERIOD
    ).withColumnRenamed("conteo_actual", "saved_count")
    return checks.join_previous_counts(
        _stats_as_of(spark, data_dir, as_of), state_df
    ).drop("latest_ts")


def track_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Save counts for two consecutive runs to a scratch directory and return the second run's rows."""
    state_path = scratch_folder(spark)
    for run_ts in (as_of - health.CHECK_PERIOD, as_of):
        saved_df = health.track_counts(
            _stats_as_of(spark, data_dir, run_ts), state_path, time.run_clock(run_ts)
        )
    return saved_df.select("dataset", "conteo_anterior", "conteo_actual", "saved_count")


def check_growth(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return each feed's growth verdict at `as_of`."""
    return checks.check_growth(join_previous_counts(spark, data_dir, as_of)).drop(
        "run_ts", "check_name"
    )


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return each feed's freshness verdict at `as_of`."""
    return checks.check_freshness(_stats_as_of(spark, data_dir, as_of)).drop(
        "run_ts", "check_name"
    )


def check_batch_ran(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Check that the KPI summary has rows for `run_date`."""
    return checks.check_batch_ran(kpi_summary(spark, data_dir, run_date), run_date)


def problem_message(
    spark: SparkSession, data_dir: str, runs: time.Schedule = CHECK_RUNS
) -> DataFrame:
    """Count the scheduled runs in which each problem message appeared."""
    problem = checks.problem_message("check_name", "dataset", "status").alias("problem")
    return (
        _all_verdicts(spark, data_dir, runs)
        .filter(~F.col("ok"))
        .groupBy(problem)
        .agg(F.count("*").alias("n_runs"))
    )


def quality_problems(
    spark: SparkSession, data_dir: str, runs: time.Schedule = CHECK_RUNS
) -> DataFrame:
    """Return each scheduled run's problems with their positions in the report."""
    problems = _all_problems(spark, data_dir, runs)
    return problems.filter(F.isnotnull("problem")).select(
        "run_ts", "position", "problem"
    )


def join_problems(
    spark: SparkSession, data_dir: str, runs: time.Schedule = CHECK_RUNS
) -> DataFrame:
    """Concatenate the distinct problems from each day's runs into a daily report."""
    problems = _all_problems(spark, data_dir, runs)
    report = checks.join_problems(F.sort_array(F.collect_set("problem"))).alias(
        "report"
    )
    return problems.groupBy(time.utc_day("run_ts").alias("day")).agg(report)


def quality_report(
    spark: SparkSession, data_dir: str, runs: time.Schedule = CHECK_RUNS
) -> DataFrame:
    """Return the report for each scheduled run."""
    return checks.quality_report(_all_problems(spark, data_dir, runs))


def quality_gate(
    spark: SparkSession, data_dir: str, runs: time.Schedule = CHECK_RUNS
) -> DataFrame:
    """Return the quality gate result for each scheduled run."""
    return checks.quality_gate(quality_report(spark, data_dir, runs)).drop("report")
