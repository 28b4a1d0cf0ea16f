"""Skew-resistant equi-joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tens of megabytes, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000

# A key is hot if it accounts for more than this fraction of the rows, so there are at most 100 hot keys.
_HOT_KEY_FRACTION = 0.01


def join_dimension(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join a fact table to a dimension, dropping facts with a null or unmatched key.

    Spark broadcasts the dimension if its files are small, and otherwise splits skewed partitions.
    """
    return fact.join(dimension, key)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether `df` can be broadcast. This runs a count, and assumes `df` is narrow and cheap to compute.

    Spark would detect this at runtime, but only after shuffling the large side of the join.
    """
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df) else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join with `df` shuffles both sides.

    Spark bases its size estimate on compressed file sizes and ignores rows added by `explode`.
    """
    return df.hint("merge")


class SaltSpec(NamedTuple):
    """Salting parameters: the number of salt buckets per key (`ways`) and the columns hashed to pick one (`by`)."""

    ways: Column
    by: Sequence[str]

    def spread(self, df: DataFrame) -> DataFrame:
        """Add `_salt`, assigning each row to one of its key's salt buckets."""
        return df.withColumn("_salt", F.pmod(F.xxhash64(*self.by), self.ways))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per `_salt` value of its key."""
        return lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self.ways - 1))
        )


def salt_hot_keys(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> SaltSpec:
    """Build a `SaltSpec` that spreads each hot key over all partitions in a `lookup_join`.

    Hot keys are detected in one pass without a shuffle. The `by` columns should distinguish rows with the same
    key. Unlike a random salt, their hash is deterministic, so a recomputed row goes to the same partition.
    """
    key_hash = F.xxhash64(*keys)
    hot_key_hashes = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return SaltSpec(
        F.when(key_hash.isin(hot_key_hashes), n_partitions).otherwise(1).cast("bigint"),
        by,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt: SaltSpec | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key, without sending a hot key to a single task.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. An adjacent aggregation on the same keys breaks these conditions, so the keys
    are packed into a struct to give the join its own shuffles. Passing `salt` spreads hot keys regardless of
    Spark's skew thresholds.
    """
    join_keys = [*keys, "_salt"] if salt else keys
    if salt:
        if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
            raise TypeError(
                f"{keys} must have the same types on both sides, or their hashes would differ"
            )
        df = salt.spread(df)
        lookup_df = salt.replicate(lookup_df)
    for key in keys:
        lookup_df = lookup_df.filter(F.isnotnull(key))
    keyed_lookup = lookup_df.withColumn("_key", F.struct(*join_keys)).drop(*join_keys)
    return (
        df.withColumn("_key", F.struct(*join_keys))
        .join(keyed_lookup, "_key", how)
        .drop("_key", "_salt")
    )


def broadcast_or_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a `lookup_join`, broadcasting `lookup_df` if it is small and salting the hot keys of `df` otherwise."""
    if is_broadcastable(lookup_df):
        return lookup_join(df, F.broadcast(lookup_df), keys, how)
    return lookup_join(df, lookup_df, keys, how, salt_hot_keys(df, keys, by))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
