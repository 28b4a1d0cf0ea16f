"""Readers for forum documents in JSON Lines format: plain JSON and a document store's Extended JSON export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions import with_pushdown_barrier
from playtide.functions.text import parse_json_object
from playtide.schemas import FORUM_EVENTS, TABLES, column_names
from playtide.sources.files import relative_file_path
from playtide.sources.tables import Increment, file_stream_reader, filter_after_cursor

# The export wraps ids, 64-bit numbers and dates in single-field objects (Extended JSON).
EXPORT_SCHEMA = (
    "_id struct<`$oid`: string>, appid struct<`$numberLong`: string>, tipo_interaccion string, "
    "usuario_id struct<`$numberLong`: string>, nombre_usuario string, fecha_evento struct<`$date`: string>, "
    "comentario string"
)


def stream_documents(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream files of plain JSON forum documents, at most `max_files` per batch.

    A missing `arrival_ts` defaults to the file's modification time. For a line that is not exactly one JSON object,
    `archivo` and `linea` hold the source file and raw text. `linea` is null for all other lines.
    """
    parsed_df = _parse_documents(
        file_stream_reader(spark, max_files).text(path), path, TABLES[FORUM_EVENTS]
    )
    fields = {
        name: F.col("document")[name] for name in column_names(TABLES[FORUM_EVENTS])
    }
    fields["arrival_ts"] = F.coalesce(fields["arrival_ts"], "arrival_ts")
    return parsed_df.withColumns(
        fields | {"linea": F.when(F.isnull("document"), F.col("linea"))}
    ).drop("document")


def read_documents(
    spark: SparkSession, path: str, last_id: str | None = None
) -> Increment:
    """Read exported documents with an id greater than `last_id`, flattened to the forum table schema."""
    documents_df = _parse_documents(spark.read.text(path), path, EXPORT_SCHEMA).select(
        F.col("document._id.$oid").alias("object_id"),
        F.col("document.appid.$numberLong").try_cast("bigint").alias("appid"),
        "document.tipo_interaccion",
        F.col("document.usuario_id.$numberLong").try_cast("bigint").alias("usuario_id"),
        "document.nombre_usuario",
        F.col("document.fecha_evento.$date").alias("fecha_evento"),
        "document.comentario",
        "arrival_ts",
    )
    return filter_after_cursor(documents_df, "object_id", last_id)


def read_invalid_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the lines to quarantine: those that `read_documents` skips because they are malformed or have no id."""
    return (
        _parse_documents(spark.read.text(path), path, EXPORT_SCHEMA)
        .filter(F.isnull("document._id.$oid"))
        .drop("document")
    )


def _parse_documents(lines_df: DataFrame, path: str, schema: str) -> DataFrame:
    non_blank_df = lines_df.filter(F.col("value").rlike(r"\S")).select(
        relative_file_path(lines_df.sparkSession, path).alias("archivo"),
        F.col("value").alias("linea"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
    )
    return non_blank_df.withColumn(
        "document", with_pushdown_barrier(parse_json_object("linea", schema))
    )
