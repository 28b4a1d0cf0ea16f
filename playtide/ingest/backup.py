"""Incremental backup and restore of the daily datasets and their ingest state.

A backup copies only the day partitions that changed since the previous backup, into a new directory. Its manifest
records each partition's location, row count and checksum. The manifest is written last and copies are immutable, so
an interrupted backup leaves earlier ones intact. Pause ingest during a backup to keep data and state consistent.
"""

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.config import Config
from playtide.ingest.compaction import VerificationError
from playtide.ingest.repair import day_fingerprints
from playtide.operators.frames import empty_frame, union_with_label, union_sources
from playtide.schemas import DATASETS, column_names
from playtide.session import run_concurrently
from playtide.sources.daily import (
    daily_schema,
    get_daily_fingerprints,
    read_daily,
    read_days,
)

# Subdirectories of `state` that store polling cursors and streaming checkpoints.
_STATE_DIRS = ("cursors", "ingest")


def create_backup(
    spark: SparkSession,
    config: Config,
    backup_root: str,
    datasets: Sequence[str] = tuple(DATASETS),
) -> str:
    """Create an incremental backup under `backup_root` and return its name. Missing datasets are skipped."""
    name = f"backup-{uuid.uuid4().hex}"
    previous = storage.read_state(spark, f"{backup_root}/latest.json").get(
        "datasets", {}
    )

    def back_up_dataset(dataset: str) -> tuple[str, dict]:
        fingerprints = get_daily_fingerprints(spark, config.output, dataset)
        entries = {
            day: entry
            for day, entry in previous.get(dataset, {}).items()
            if entry["footprint"] == fingerprints.get(day)
        }
        if changed_days := fingerprints.keys() - entries:
            changed_df = read_days(spark, config.output, dataset, changed_days)
            _write(changed_df, f"{backup_root}/{name}/{dataset}")
            for day, content in _collect_day_fingerprints(changed_df, dataset).items():
                entries[day] = {
                    "backup": name,
                    "footprint": fingerprints[day],
                    "content": content,
                }
        return dataset, entries

    existing_datasets = [
        dataset
        for dataset in datasets
        if storage.exists(spark, f"{config.output}/{dataset}")
    ]
    manifest = {
        "name": name,
        "datasets": dict(run_concurrently(spark, back_up_dataset, existing_datasets)),
    }
    for state_dir in _STATE_DIRS:
        storage.copy_small_folder(
            spark,
            f"{config.state}/{state_dir}",
            f"{backup_root}/{name}/state/{state_dir}",
        )
    for manifest_name in (name, "latest"):
        storage.write_state(spark, f"{backup_root}/{manifest_name}.json", manifest)
    return name


def restore_backup(
    spark: SparkSession, backup_root: str, config: Config, name: str = "latest"
) -> None:
    """Restore the empty `config.output` and `config.state` using only the backup, so ingest can resume there.

    Raises:
        FileExistsError: if a dataset or state directory already exists. Nothing is overwritten.
        VerificationError: if the restored rows do not match the manifest. Ingest state is not restored in that case.
    """
    manifest = _read_manifest(spark, backup_root, name)
    dataset_paths = [f"{config.output}/{dataset}" for dataset in manifest["datasets"]]
    for path in dataset_paths + [
        f"{config.state}/{state_dir}" for state_dir in _STATE_DIRS
    ]:
        if storage.exists(spark, path):
            raise FileExistsError(path)

    def restore_dataset(dataset: str) -> None:
        entries = manifest["datasets"][dataset]
        _write(
            _read_backup_rows(spark, backup_root, dataset, entries).drop("backup"),
            f"{config.output}/{dataset}",
        )
        expected = {day: entry["content"] for day, entry in entries.items()}
        if (
            _collect_day_fingerprints(
                read_daily(spark, config.output, dataset), dataset
            )
            != expected
        ):
            raise VerificationError(
                f"{dataset} differs from what {manifest['name']} recorded"
            )

    run_concurrently(spark, restore_dataset, manifest["datasets"])
    for state_dir in _STATE_DIRS:
        storage.copy_small_folder(
            spark,
            f"{backup_root}/{manifest['name']}/state/{state_dir}",
            f"{config.state}/{state_dir}",
        )


def backup_inventory(
    spark: SparkSession, backup_root: str, name: str = "latest"
) -> DataFrame:
    """Count a backup's rows (`n_events`) per `dataset` and `day`. `copied` flags partitions that it wrote itself."""
    manifest = _read_manifest(spark, backup_root, name)
    dfs = {
        dataset: _read_backup_rows(
            spark, backup_root, dataset, manifest["datasets"].get(dataset, {})
        )
        for dataset in DATASETS
    }
    copied = (F.col("backup") == manifest["name"]).alias("copied")
    return (
        union_with_label(dfs, "day", copied)
        .groupBy("dataset", "day", "copied")
        .agg(F.count("*").alias("n_events"))
    )


def _read_manifest(spark: SparkSession, backup_root: str, name: str) -> dict:
    if manifest := storage.read_state(spark, f"{backup_root}/{name}.json"):
        return manifest
    raise FileNotFoundError(f"{backup_root} holds no complete backup {name!r}")


def _read_backup_rows(
    spark: SparkSession, backup_root: str, dataset: str, entries: dict
) -> DataFrame:
    """Read the day partitions in `entries`, adding a `backup` column with the name of the backup that wrote each."""
    days_by_backup = defaultdict(list)
    for day, entry in entries.items():
        days_by_backup[entry["backup"]].append(day)
    dfs = (
        read_days(spark, f"{backup_root}/{name}", dataset, days).withColumn(
            "backup", F.lit(name)
        )
        for name, days in days_by_backup.items()
    )
    return union_sources(
        [empty_frame(spark, f"{daily_schema(dataset)}, backup string"), *dfs]
    )


def _write(df: DataFrame, path: str) -> None:
    """Write partitioned by day and batch, so a batch retried after a restore still overwrites its own output."""
    df.write.partitionBy("day", "batch_id").parquet(path)


def _collect_day_fingerprints(df: DataFrame, dataset: str) -> dict[str, list]:
    fingerprints_df = day_fingerprints(df, column_names(DATASETS[dataset]))
    serializable_df = fingerprints_df.withColumns(
        {name: F.col(name).cast("string") for name in ("day", "checksum")}
    )
    return {day: content for day, *content in serializable_df.collect()}
