"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each action ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def clean_text(text_col: str) -> Column:
    """Make a text column safe to read in Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids by text hash and sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("digest"),
    )


def filter_by_key(
    docs: DataFrame, key: Column, keys_df: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop rows whose `key` is in the single-column `keys_df`. A shuffle hash join avoids sorting the texts."""
    key_col = temp_column_name("key")
    return docs.join(
        keys_df.toDF(key_col).hint("shuffle_hash"),
        key == F.col(key_col),
        "left_semi" if keep else "left_anti",
    )


def shingle_at(words_col: str, position_col: str, length: int) -> Column:
    """Return the space-separated shingle of up to `length` words starting at `position_col`."""
    return F.concat_ws(
        " ",
        *(F.get(words_col, F.col(position_col) + offset) for offset in range(length)),
    )
