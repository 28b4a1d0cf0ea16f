"""Bulk loading of sensor readings. Invalid rows are rejected without failing the load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.time import run_clock
from playtide.schemas import DATASETS, SENSOR_READINGS
from playtide.sinks.daily import AppendCounts, append_tolerant, rejects_dataset_name
from playtide.sources.daily import read_batch


def reading_rejection_reason() -> Column:
    """Return the first matching rejection reason, or null for a valid reading. Null measurements are allowed."""
    return (
        F.when(F.isnull("appid"), "no_appid")
        .when(~F.col("uso_cpu_pct").between(0, 100), "bad_cpu")
        .when(
            (F.col("jugadores_activos") < 0) | (F.col("latencia_ms") < 0),
            "negative_measure",
        )
    )


def load_readings(readings_df: DataFrame, root: str, as_of: datetime) -> AppendCounts:
    """Write the valid and rejected readings, partitioned by load date. Rejected rows include the reason."""
    return append_tolerant(
        readings_df, root, SENSOR_READINGS, reading_rejection_reason(), as_of
    )


def count_load_outcomes(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    """Summarize the rows written by one load, per server and outcome."""
    clock = run_clock(as_of)
    schema = f"{DATASETS[SENSOR_READINGS]}, reason string"
    stored_df, rejected_df = (
        read_batch(spark, root, dataset, clock.today, clock.label, schema)
        for dataset in (SENSOR_READINGS, rejects_dataset_name(SENSOR_READINGS))
    )
    return (
        stored_df.unionByName(rejected_df)
        .groupBy("servidor_id", F.coalesce("reason", F.lit("stored")).alias("outcome"))
        .agg(
            F.lit(clock.today).alias("load_date"),
            F.count("*").alias("n_readings"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
