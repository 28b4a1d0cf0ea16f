"""Readers for text files where record order matters: rotated logs and catalog deliveries.

A file must be complete when it appears, since a stream never rereads one.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.numbers import plain_number
from playtide.schemas import DELIVERY_ROWS, SERVER_LOGS, TABLES, column_names
from playtide.session import materialize
from playtide.sources.tables import file_stream_reader

_SCHEME_AND_HOST = "^[^:/]+:(?://[^/]*+)?+"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the files in a directory into the log table schema."""
    return add_line_numbers(_with_file_metadata(spark.read.text(path), path))


def stream_log_files(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from existing and new files in a directory. Pass each batch to `add_line_numbers`."""
    return _with_file_metadata(file_stream_reader(spark, max_files).text(path), path)


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers within each file. The lines must come directly from the file reader."""
    numbered_df = _with_row_numbers(lines_df, "num_linea", restart_at=["archivo"])
    return numbered_df.withColumnRenamed("value", "linea").select(
        *column_names(TABLES[SERVER_LOGS])
    )


def read_delivery_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header and one record per line into the delivery table schema.

    Columns are matched by name: extra columns are ignored and missing ones are null. Values remain strings.
    """
    df = _with_row_numbers(
        _with_file_metadata(spark.read.csv(path, header=True, escape='"'), path), "fila"
    )
    value_cols = [
        F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name)
        for name in column_names(TABLES[DELIVERY_ROWS])
        if name not in ("fila", "appid")
    ]
    return df.select(
        "fila", plain_number("appid", "bigint").alias("appid"), *value_cols
    )


def read_delivery_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines that each contain an `appid` into the metadata table schema. Documents remain strings."""
    appid = plain_number(F.get_json_object("value", "$.appid"), "bigint")
    lines_df = _with_row_numbers(
        _with_file_metadata(spark.read.text(path), path), "fila"
    )
    return lines_df.select(
        "fila", appid.alias("appid"), F.col("value").alias("documento")
    )


def relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return the file path relative to the glob's base directory, to distinguish files with the same name."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", path)
    if base_path == path:
        return F.col("_metadata.file_name")
    depth = re.sub(
        _SCHEME_AND_HOST, "", storage.qualified(spark, base_path or ".")
    ).count("/")
    return F.regexp_extract(
        "_metadata.file_path", f"{_SCHEME_AND_HOST}(?:/[^/]+){{{depth}}}/(.+)", 1
    )


def _with_file_metadata(df: DataFrame, path: str) -> DataFrame:
    return df.select(
        "*",
        relative_file_path(df.sparkSession, path).alias("archivo"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
    )


def _with_row_numbers(
    df: DataFrame, output_col: str, restart_at: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers ordered by file name and position in the file.

    A task reads each file block in order, so a row's number is its position in the block plus the row counts of
    the preceding blocks. No file has to fit in one task. The positions are materialized, since a second scan could
    split the files differently.
    """
    block_keys = ["archivo", "_block"]
    indexed_df = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy(*block_keys).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    preceding_rows = F.sum("_size").over(
        Window.partitionBy(*restart_at).orderBy(*block_keys)
    ) - F.col("_size")
    offsets_df = blocks_df.select(
        *block_keys, (preceding_rows + 1 - F.col("_first")).alias("_shift")
    )
    return indexed_df.join(offsets_df, block_keys).withColumn(
        output_col, F.col("_place") + F.col("_shift")
    )
