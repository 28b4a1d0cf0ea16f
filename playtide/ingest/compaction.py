"""Compaction of the small files that frequent appends create in a daily dataset.

Closed day partitions are rewritten into fewer files in a staging directory, verified, and only then renamed into
place. Verified output is recorded in a journal, so the next run completes an interrupted one. Ingest must not
write to the dataset during compaction.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.ingest.repair import compare_days, differing_days
from playtide.operators.frames import empty_frame, union_with_label
from playtide.schemas import DATASETS, column_names
from playtide.session import run_concurrently, materialize
from playtide.sinks.daily import replace_day, write_daily
from playtide.sources.daily import read_days

TARGET_FILE_BYTES = 256 * 1024**2


class VerificationError(RuntimeError):
    """Raised when a compacted or restored copy does not contain the same rows as the original."""


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot of the `day`, `batch_id` and `length` of a dataset's data files, without opening them."""
    if not storage.partition_values(spark, path, "day"):
        return empty_frame(spark, "day date, batch_id string, length bigint")
    batch_id = F.regexp_extract("path", "/batch_id=([^/]+)/[^/]+$", 1).alias("batch_id")
    return materialize(
        spark.read.format("binaryFile").load(path).select("day", batch_id, "length")
    )


def retryable_batches(files: DataFrame) -> list[str]:
    """Return the latest batch ID of each stream or poller. Only these can be retried, so compaction skips them."""
    writer = F.regexp_extract("batch_id", r"^(.+)-\d{8}$", 1)
    return [
        latest_id
        for _, latest_id in files.filter(writer != "")
        .groupBy(writer)
        .agg(F.max("batch_id"))
        .collect()
    ]


def repartition_by_file_count(
    stored: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition each day's rows evenly into one Spark partition per target file.

    Hashing the file path and row index spreads out duplicate rows and is deterministic on recomputation.
    """

    def lookup_by_day(values: Iterable[int]) -> Column:
        return F.map_from_arrays(
            F.lit(list(file_counts)).cast("array<date>"), F.lit(list(values))
        )[F.col("day")]

    file_index = F.pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"),
        lookup_by_day(file_counts.values()),
    )
    return stored.repartitionById(
        sum(file_counts.values()),
        lookup_by_day(accumulate(file_counts.values())) - file_index - 1,
    )


@dataclass(frozen=True)
class Compaction:
    """Compaction job for the dataset at `root/dataset`. `schema` is required only for non-standard datasets."""

    spark: SparkSession
    root: str
    dataset: str
    schema: str | None = None
    target_bytes: int = TARGET_FILE_BYTES

    def run(self, open_from: date) -> DataFrame:
        """Compact partitions before `open_from` and return `compacted`, `files_before` and `files_after` per day."""
        self._finish_noted()
        path = f"{self.root}/{self.dataset}"
        files_df = list_files(self.spark, path)
        retryable_ids = retryable_batches(files_df)
        is_closed = F.col("day") < open_from
        fragmented_df = (
            files_df.filter(is_closed & ~F.col("batch_id").isin(retryable_ids))
            .groupBy("day")
            .agg(
                F.count("*").alias("files"),
                F.ceil(F.sum("length") / self.target_bytes).alias("wanted"),
            )
            .filter(F.col("files") > F.col("wanted"))
        )
        file_counts = dict(
            fragmented_df.select(F.col("day").cast("string"), "wanted").collect()
        )
        if file_counts:
            with storage.staging_folder(self.spark, self._journal) as staging:
                self._stage(file_counts, retryable_ids, staging)
                self._finish_noted()
        listings = {
            "files_before": files_df,
            "files_after": list_files(self.spark, path),
        }
        count_exprs = [
            F.count_if(F.col("listing") == name).alias(name) for name in listings
        ]
        return (
            union_with_label(listings, label="listing")
            .groupBy("day")
            .agg(is_closed.alias("compacted"), *count_exprs)
        )

    def _stage(
        self, file_counts: dict[str, int], retryable_ids: list[str], staging: str
    ) -> None:
        """Stage each day with its target file count, verify the output and record it in the journal."""
        batch_id = f"compacted-{uuid.uuid4().hex}"
        compacted_batches = {
            day: sorted({*self._batches(day), batch_id}.difference(retryable_ids))
            for day in file_counts
        }
        columns = column_names(self.schema or DATASETS[self.dataset])
        source_df = self._read(self.root, file_counts).filter(
            ~F.col("batch_id").isin(retryable_ids)
        )
        write_daily(
            repartition_by_file_count(source_df, file_counts),
            staging,
            self.dataset,
            batch_id,
        )
        mismatched_days = differing_days(
            compare_days(source_df, self._read(staging, file_counts), columns)
        )
        if mismatched_days:
            raise VerificationError(
                f"{self.dataset}: copies differ for {mismatched_days}"
            )
        storage.write_state(
            self.spark,
            self._note_path,
            {"staging": staging, "absorbed": compacted_batches},
        )

    def _finish_noted(self) -> None:
        pending = storage.read_state(self.spark, self._note_path)
        if pending:
            run_concurrently(
                self.spark,
                lambda item: self._publish(pending["staging"], *item),
                pending["absorbed"].items(),
            )
            storage.write_state(self.spark, self._note_path, {})

    def _publish(self, staging: str, day: str, absorbed: list[str]) -> None:
        if not storage.exists(self.spark, f"{staging}/{self.dataset}/day={day}"):
            return
        # Copy retryable batches, and any appended since an interrupted run, to staging unchanged.
        # If a batch is already staged, keep the larger copy: retries only add rows and interruptions only lose them.
        for batch_id in set(self._batches(day)).difference(absorbed):
            in_batch = F.col("batch_id") == batch_id
            live_df, staged_df = (
                self._read(root, [day]).filter(in_batch)
                for root in (self.root, staging)
            )
            if live_df.count() > staged_df.count():
                write_daily(live_df, staging, self.dataset, batch_id)
        replace_day(self.spark, staging, self.root, self.dataset, day)

    def _read(self, root: str, days: Iterable[str]) -> DataFrame:
        return read_days(self.spark, root, self.dataset, days, self.schema)

    def _batches(self, day: str) -> list[str]:
        return storage.partition_values(
            self.spark, f"{self.root}/{self.dataset}/day={day}", "batch_id"
        )

    @property
    def _journal(self) -> str:
        return f"{self.root}/{self.dataset}.compaction"

    @property
    def _note_path(self) -> str:
        return f"{self._journal}/state.json"
