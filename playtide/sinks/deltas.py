"""Merge-on-read tables that a stream updates by appending deltas, so each batch writes only its changes.

Each batch writes its own `<partition>=.../batch_id=...` directory, which a retry overwrites. Deltas are merged at
read time, and a partition's batch directories are periodically compacted into one. Concurrent writers are not
supported.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.schemas import column_names
from playtide.sources.daily import read_partitions

_COMPACTED = "folded"
_SIGN = "sign"


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table whose `schema` includes the non-null partition column `partition_by`.

    Attributes:
        totals: maps value columns to the SQL aggregates that merge them across batches; the other columns form the
            key. If omitted, the table is a set of rows that batches insert with `sign` 1 and retract with `sign` -1.
        fold_after: the number of batch directories in a partition that triggers compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    totals: Mapping[str, str] | None = None
    partition_by: str = "day"
    fold_after: int = 100

    def partitions(self) -> list[str]:
        return storage.partition_values(self.spark, self.path, self.partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """The stored partitions that `rows` belong to."""
        existing = self.partitions()
        values = (
            df.select(F.col(self.partition_by).cast("string")).distinct().collect()
            if existing
            else []
        )
        return [value for (value,) in values if value in existing]

    def read(
        self,
        partitions: Iterable[str] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current rows of the whole table or the given partitions.

        `before` is a batch ID to exclude, since an earlier attempt at that batch may already have written rows.
        `narrow` filters rows by key before the deltas are merged.
        """
        existing = self.partitions()
        selected = (
            existing if partitions is None else set(partitions).intersection(existing)
        )
        df = read_partitions(
            self.spark, self.path, self._stored_schema, self.partition_by, selected
        )
        df = narrow(df.filter(F.col("batch_id") != before) if before else df)
        if any(len(self._batches(partition)) > 1 for partition in selected):
            df = self._added_up(df)
        return df.select(*column_names(self.schema))

    def appended(self, batch_id: str, partitions: Iterable[str]) -> DataFrame:
        """Read the rows that one batch wrote to the given partitions."""
        df = read_partitions(
            self.spark, self.path, self._stored_schema, self.partition_by, partitions
        )
        return df.filter(F.col("batch_id") == batch_id)

    def begin(self, batch_id: str) -> None:
        """Prepare for a batch by resuming or starting compaction if needed. This moves files, so call before any read.

        Raises:
            RuntimeError: if a stream with a different checkpoint wrote the table, which would double-count input.
        """
        state = storage.read_state(self.spark, self._note_path)
        if (
            state.get("batch_id", batch_id).rpartition("-")[0]
            != batch_id.rpartition("-")[0]
        ):
            raise RuntimeError(
                f"another stream has filled {self.path}; restore its state or use a new table"
            )
        if "staged" in state:
            self._finish_fold(state)
        elif to_compact := [
            name
            for name in state.get("changed", [])
            if len(self._batches(name)) >= self.fold_after
        ]:
            with storage.staging_folder(
                self.spark, f"{self.path}.journal"
            ) as staging_dir:
                self._write(
                    self.read(to_compact, before=batch_id), staging_dir, _COMPACTED
                )
                state |= {"staged": staging_dir, "changed": to_compact}
                storage.write_state(self.spark, self._note_path, state)
                self._finish_fold(state)

    def append(self, df: DataFrame, batch_id: str) -> list[str]:
        """Append a batch, which must have one row per key, and return the affected partitions."""
        changed_partitions = self._write(df, self.path, batch_id)
        storage.write_state(
            self.spark,
            self._note_path,
            {"batch_id": batch_id, "changed": changed_partitions},
        )
        return changed_partitions

    def replace(self, old: DataFrame, new: DataFrame, batch_id: str) -> None:
        """Retract the existing rows `old` and insert `new`, skipping rows in both. For tables without `totals`."""
        if self.partitions():
            columns = column_names(self.schema)
            deletes, inserts = (
                df.select(*columns, F.lit(sign).alias(_SIGN))
                for df, sign in ((old, -1), (new, 1))
            )
            new = self._added_up(deletes.union(inserts))
        self.append(new, batch_id)

    def _added_up(self, df: DataFrame) -> DataFrame:
        aggregates = self.totals or {_SIGN: f"int(sum({_SIGN}))"}
        keys = [name for name in column_names(self.schema) if name not in aggregates]
        merged_df = df.groupBy(*keys).agg(
            *(F.expr(expr).alias(name) for name, expr in aggregates.items())
        )
        return merged_df if self.totals else merged_df.filter(F.col(_SIGN) != 0)

    def _write(self, df: DataFrame, path: str, batch_id: str) -> list[str]:
        observation = Observation()
        changed = (
            F.collect_set(self.partition_by).cast("array<string>").alias("changed")
        )
        signed_df = df if _SIGN in df.columns else df.withColumn(_SIGN, F.lit(1))
        batch_df = signed_df.withColumn("batch_id", F.lit(batch_id)).select(
            *column_names(self._stored_schema)
        )
        writer = batch_df.observe(observation, changed).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, "overwrite", [self.partition_by, "batch_id"])
        return observation.get["changed"]

    def _finish_fold(self, state: dict) -> None:
        for partition in state["changed"]:
            df = read_partitions(
                self.spark,
                state["staged"],
                self._stored_schema,
                self.partition_by,
                [partition],
            )
            writer = df.drop(self.partition_by).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                f"{self.path}/{self.partition_by}={partition}", "overwrite", "batch_id"
            )
        storage.write_state(
            self.spark, self._note_path, {"batch_id": state["batch_id"]}
        )

    def _batches(self, partition: str) -> list[str]:
        return storage.partition_values(
            self.spark, f"{self.path}/{self.partition_by}={partition}", "batch_id"
        )

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, batch_id string" + (
            "" if self.totals else f", {_SIGN} int"
        )

    @property
    def _note_path(self) -> str:
        return f"{self.path}.journal/state.json"


def latest_by_aggregates(order_by: str, columns: Iterable[str]) -> dict[str, str]:
    """Build `DeltaTable.totals` aggregates that keep the row with the highest `order_by` value."""
    return {name: f"max_by({name}, {order_by})" for name in columns}


def with_bucket(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add a `bucket` column for hash-partitioning a table by `key`."""
    return df.withColumn("bucket", F.pmod(F.hash(key), F.lit(num_buckets)))
