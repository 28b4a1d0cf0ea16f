"""SparkSession setup and shared execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playtide import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results. They enable Parquet row group skipping for timestamp filters, clean up
# unused checkpoints, speed up plan construction and re-execution, and keep streaming state off-heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "playtide", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master comes from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            f"{storage.qualified(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtide-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage. The result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `df` and compute one aggregate over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which enables column pruning and gives Spark accurate size statistics."""
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Yield a materialized copy of `df` and delete it on exit, so long-running streams do not accumulate files.

    Adaptive query execution is disabled for a stateful stream's micro-batches. Pass the main session as `spark`
    to enable it for the copy.
    """
    spark = spark or df.sparkSession
    with storage.staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        df.write.parquet(staging_dir, mode="append")
        yield spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
