"""Parquet serving tables with partition overwrite and merge operations. Concurrent writers are not supported."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.operators.frames import empty_frame
from playtide.schemas import column_names
from playtide.session import staged
from playtide.sources.daily import read_partitions


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a derived table and return a DataFrame that reads the written files."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, optionally partitioned by one non-null column of path-safe values."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if nothing has been written."""
        if partitions is not None:
            df = read_partitions(
                self.spark, self.path, self.schema, self.partition_by, partitions
            )
        elif storage.exists(self.spark, self.path):
            df = self.spark.read.schema(self.schema).parquet(self.path)
        else:
            df = empty_frame(self.spark, self.schema)
        return df.select(*column_names(self.schema))

    def partitions(self) -> list[str]:
        return storage.partition_values(self.spark, self.path, self.partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `df`."""
        return sorted(
            value
            for (value,) in df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        )

    def overwrite(self, df: DataFrame, partitions: Iterable = ()) -> list[str]:
        """Overwrite the partitions in `df`, truncate any others in `partitions`, and return all affected partitions.

        Use this when a retry can recompute `df`. If `df` is derived from this table, use `rewrite`.
        Each task writes one file per partition value it holds, so rebalance data that spans many partitions.
        """
        df = df.select(*column_names(self.schema))
        if self.partition_by is None:
            df.write.parquet(self.path, mode="overwrite")
            return []
        observation = Observation()
        writer = df.observe(
            observation,
            F.collect_set(self.partition_by).cast("array<string>").alias("written"),
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", self.partition_by
        )
        written = set(observation.get["written"])
        to_truncate = (
            {str(value) for value in partitions}
            .difference(written)
            .intersection(self.partitions())
        )
        for value in to_truncate:
            empty_df = empty_frame(self.spark, self.schema).drop(self.partition_by)
            empty_df.write.parquet(
                f"{self.path}/{self.partition_by}={value}", mode="overwrite"
            )
        return sorted(written | to_truncate)

    def rewrite(
        self, df: DataFrame, partitions: Iterable = (), version: str | None = None
    ) -> None:
        """Replace `partitions` (or an unpartitioned table) with rows derived from their current contents.

        `df` may also create new partitions. Spark's overwrite is not atomic, so the rows are staged and the change
        is recorded in a write-ahead journal first. If the job then fails, the next `ensure_table` completes the change.
        """
        state = self._settled()
        existing_partitions = self.partitions()
        to_replace = sorted(
            {str(value) for value in partitions}.intersection(existing_partitions)
        )
        if self.partition_by and not to_replace:
            # New partitions have no existing data to protect, so write them directly. Recovery truncates them.
            self._note(state | {"sound": existing_partitions})
            self._note({"version": version, "changed": self.overwrite(df)})
            return
        with storage.staging_folder(self.spark, self._journal) as staging_dir:
            df.select(*column_names(self.schema)).write.parquet(
                staging_dir, mode="append"
            )
            self._note(
                {"version": version, "replaced": to_replace, "staged": staging_dir}
            )
            self.recover()

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by `updates` with the result of `merge_fn(existing, updates)`.

        If a partitioned table has no partitions yet, `updates` is written directly. Replaying the latest `version`
        is a no-op, so even additive merges are applied exactly once.
        """
        if version is not None and version == self.version():
            return
        if self.partition_by and not self.partitions():
            self.rewrite(updates, version=version)
            return
        with staged(updates, self.spark) as staged_updates:
            affected_partitions = (
                self.partitions_of(staged_updates) if self.partition_by else None
            )
            self.rewrite(
                merge_fn(self.read(affected_partitions), staged_updates),
                affected_partitions or (),
                version,
            )

    def version(self) -> str | None:
        """Return the version of the latest rewrite."""
        return self._settled().get("version")

    def last_changed(self) -> list[str]:
        """Return the partitions changed by the latest rewrite, for refreshing downstream tables."""
        return self._settled().get("changed", [])

    def recover(self) -> None:
        """Complete a staged rewrite, or roll back an interrupted direct write."""
        state = self._noted()
        if "staged" in state:
            staged_df = self.spark.read.schema(self.schema).parquet(state["staged"])
            self._note(
                {
                    "version": state["version"],
                    "changed": self.overwrite(staged_df, state["replaced"]),
                }
            )
        elif "sound" in state:
            self.overwrite(
                self.read([]), set(self.partitions()).difference(state.pop("sound"))
            )
            self._note(state)

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal"

    def _noted(self) -> dict:
        return storage.read_state(self.spark, f"{self._journal}/state.json")

    def _settled(self) -> dict:
        state = self._noted()
        if "staged" in state or "sound" in state:
            raise RuntimeError(
                f"a change to {self.path} was interrupted; open it again with ensure_table"
            )
        return state

    def _note(self, state: dict) -> None:
        storage.write_state(self.spark, f"{self._journal}/state.json", state)


def ensure_table(
    spark: SparkSession, path: str, schema: str, partition_by: str | None = None
) -> Table:
    """Open a table for writing, creating it if missing and recovering any interrupted write. Existing data is kept."""
    table = Table(spark, path, schema, partition_by)
    storage.make_folder(spark, path)
    table.recover()
    return table


def upsert(updates: DataFrame, target: Table, keys: Sequence[str]) -> None:
    """Upsert `updates` into `target` by key, leaving all other rows unchanged.

    Keys must be non-null, be unique in `updates` and determine the partition.
    """
    target.merge(
        updates,
        lambda existing, new: existing.join(new, list(keys), "left_anti").unionByName(
            new
        ),
    )


def accumulate(
    updates: DataFrame,
    target: Table,
    keys: Sequence[str],
    aggs: Sequence[Column],
    version: str,
) -> None:
    """Merge `updates` into `target` by non-null key using the aggregates `aggs`, once per `version`.

    Unmatched existing rows are copied unchanged, so a small batch shuffles only its own rows and their matches.
    """

    def merge_aggregates(existing: DataFrame, new: DataFrame) -> DataFrame:
        matched, unmatched = (
            existing.join(new, list(keys), how) for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(matched.unionByName(new).groupBy(*keys).agg(*aggs))

    target.merge(updates, merge_aggregates, version)
