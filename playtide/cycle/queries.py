"""Predefined end-to-end pipeline run over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtide.config import scratch_config
from playtide.cycle.job import cycle_overview, run_cycle
from playtide.operators.frames import union_sources
from playtide.period import NOW
from playtide.quality.health import CHECK_PERIOD


def run_full_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Run two cycles one check period apart in a scratch directory and return each dataset's status per run."""
    config = scratch_config(spark, data_dir)
    check_results = [
        run_cycle(spark, config, run_ts).verdicts
        for run_ts in (as_of - CHECK_PERIOD, as_of)
    ]
    return cycle_overview(union_sources(check_results), config.fail_at)
