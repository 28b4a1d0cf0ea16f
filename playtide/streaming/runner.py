"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtide.session import scratch_folder
from playtide.sinks.deltas import DeltaTable

_QUERY_ID = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, state and trigger settings for a streaming query.

    `every` is the trigger interval. If unset, the query processes all available data and stops. Restarting with
    the same `state` directory resumes from the checkpoint.
    """

    state: str
    every: timedelta | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        return writer.option("checkpointLocation", f"{self.state}/checkpoint").start()

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch(batch_df, batch_id)` for every micro-batch.

        The batch ID is stable across retries. Batch numbers restart with each new checkpoint, so the ID includes
        the checkpoint's query ID to avoid collisions with batches written by earlier queries.
        """

        def process_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
            process_batch(batch_df, f"{query_id}-{batch_number:08d}")

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(
                process_with_batch_id
            )
        )

    def maintain(
        self,
        tables: Sequence[DeltaTable],
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Like `for_each_batch`, but call `begin` on each table before `process_batch` appends to it."""

        def begin_and_process(batch_df: DataFrame, batch_id: str) -> None:
            for table in tables:
                table.begin(batch_id)
            process_batch(batch_df, batch_id)

        return self.for_each_batch(stream, begin_and_process, output_mode)


def create_temp_run(spark: SparkSession) -> StreamRun:
    """Create a one-off run with a temporary checkpoint, so the input is read from the beginning."""
    return StreamRun(scratch_folder(spark))


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
