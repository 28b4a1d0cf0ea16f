"""JSON document sinks for search indexing and monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtide.functions.text import to_json_document
from playtide.functions.time import daily_index_name

# Gzip files are not splittable, so cap the number of documents per file.
DOCUMENTS_PER_FILE = 500_000


def text_file_options(compression: str) -> dict[str, str | int]:
    """Return writer options for JSON document files, which compress well because field names repeat."""
    return {
        "compression": compression,
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": DOCUMENTS_PER_FILE,
    }


def to_documents(df: DataFrame, index_prefix: str, *fields: str) -> DataFrame:
    """Add the columns `indice` (daily index name) and `document` (non-null `fields` and `@timestamp` as JSON)."""
    document = to_json_document(*fields, F.col("event_ts").alias("@timestamp"))
    return df.withColumns(
        {"indice": daily_index_name(index_prefix, "event_ts"), "document": document}
    )


def write_bulk_files(
    documents: DataFrame, path: str, id_column: str, split_by: Sequence[str] = ()
) -> None:
    """Overwrite `path` with bulk-load text files partitioned by index, then by the `split_by` columns.

    Each document is preceded by an action line with its index and ID. The ID makes loading idempotent: reloading
    an export overwrites the documents instead of duplicating them.
    """
    metadata = F.struct(
        F.col("indice").alias("_index"), F.col(id_column).cast("string").alias("_id")
    )
    lines = F.concat(to_json_document(metadata.alias("index")), F.lit("\n"), "document")
    writer = documents.select(
        "indice", *split_by, lines.alias("value")
    ).write.partitionBy("indice", *split_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)


def as_json(events: DataFrame) -> DataFrame:
    """Serialize each event's non-null columns to a JSON `document`, regardless of event type."""
    return events.select(to_json_document("*").alias("document"))


def debug_tap(
    events: DataFrame, path: str, compression: str = "gzip"
) -> DataStreamWriter:
    """Build a stream writer that writes every event to `path` as JSON lines, exactly once. Call `start` to run it.

    Spark and `zcat` can read the gzip files directly. Pass `compression="none"` for plain text.
    """
    return (
        as_json(events)
        .writeStream.format("text")
        .options(path=path, **text_file_options(compression))
    )
