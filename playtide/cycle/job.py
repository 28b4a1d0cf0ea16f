"""Run one cycle of all scheduled jobs. Jobs share only the configuration and their persisted output."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.activity.merge import run_activity_merge
from playtide.config import Config
from playtide.functions.time import run_clock
from playtide.ingest.polling import poll_arrivals
from playtide.kpi.summary import run_kpi_batch
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.quality import checks
from playtide.quality.health import HealthCheckResult, check_health
from playtide.schemas import ENRICHED_ACTIVITY, FEED_NAMES
from playtide.session import run_concurrently


def run_cycle(
    spark: SparkSession, config: Config, as_of: datetime | None = None
) -> HealthCheckResult:
    """Ingest new data since the last cycle, then run the KPI load, activity merge and health check.

    Each job waits only for its upstream dependencies. A quality gate failure is reported in the result and does not
    block the next cycle.
    """
    clock = run_clock(as_of)
    ingest = partial(poll_arrivals, spark, config, as_of=clock.as_of)

    def ingest_and_merge() -> None:
        run_concurrently(spark, ingest, PLAYER_FEEDS)
        # A merge with no activity writes nothing. Create the directory so the check sees it as empty, not missing.
        storage.make_folder(spark, f"{config.output}/{ENRICHED_ACTIVITY}")
        run_activity_merge(spark, config, clock.as_of)

    independent_jobs = [
        partial(ingest, feed) for feed in FEED_NAMES if feed not in PLAYER_FEEDS
    ]
    independent_jobs.append(partial(run_kpi_batch, spark, config, clock.today))
    run_concurrently(spark, lambda job: job(), [ingest_and_merge, *independent_jobs])
    return check_health(spark, config, clock.as_of)


def cycle_overview(check_results: DataFrame, failure_threshold: int = 2) -> DataFrame:
    """Summarize stored check results as one row per run and monitored dataset, including run-level metrics."""

    def has_passed(check_name: str) -> Column:
        return F.bool_or(F.col("ok") & (F.col("check_name") == check_name))

    dataset_metrics = (
        check_results.filter(F.col("check_name") != "batch")
        .groupBy("run_ts", "dataset")
        .agg(
            F.max("conteo_actual").alias("n_rows"),
            F.max("latest_ts").alias("latest_ts"),
            has_passed("growth").alias("growth_ok"),
            has_passed("freshness").alias("fresh_ok"),
        )
    )
    run_metrics = check_results.groupBy("run_ts").agg(
        F.max("filas_hoy").alias("filas_hoy"),
        F.count_if(~F.col("ok")).cast("int").alias("n_problems"),
    )
    return dataset_metrics.join(
        checks.quality_gate(run_metrics, failure_threshold), "run_ts"
    )
