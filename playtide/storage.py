"""Helpers for directories and small state files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the `column=value` directories directly under `path`, sorted lexicographically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    )


def footprint(spark: SparkSession, path: str) -> list[int]:
    """Return a directory's file count, byte size and modification time for change detection. No file is opened."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename. The target must not exist and is never overwritten."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def copy_small_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory of state files, if it exists, to a new location. Use Spark to copy data files."""
    if exists(spark, source):
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        delete_source = False
        copy(
            *_get_fs_and_path(spark, source),
            *_get_fs_and_path(spark, target),
            delete_source,
            spark._jsc.hadoopConfiguration(),
        )


def read_state(spark: SparkSession, path: str) -> dict:
    """Read a JSON state file, or return an empty dict if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    """Replace a state file atomically, so that a reader sees either the old or the new content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(json.dumps(state).encode()))
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named staging directory. It is deleted on success and kept for recovery on failure."""
    path = f"{parent}/staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
