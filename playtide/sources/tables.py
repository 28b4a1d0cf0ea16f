"""Read input tables from a directory of Parquet tables or from a database."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playtide.functions.time import LOCAL_ZONE
from playtide.schemas import DIMENSION_KEYS, FACTS, TABLES, column_names
from playtide.sources.database import Database

Source = str | Database


class InputPath(str):
    """An input directory path that also specifies a warehouse source and a time zone.

    Built-in queries accept it in place of a plain path, which implies one directory for all tables and `LOCAL_ZONE`.
    """

    warehouse: Source
    zone: str

    def __new__(cls, path: str, warehouse: Source, zone: str):
        instance = super().__new__(cls, path)
        instance.warehouse, instance.zone = warehouse, zone
        return instance


def get_time_zone(path: str) -> str:
    return path.zone if isinstance(path, InputPath) else LOCAL_ZONE


def get_warehouse_source(source: Source) -> Source:
    return source.warehouse if isinstance(source, InputPath) else source


class Increment(NamedTuple):
    """The result of an incremental read: the new rows and the cursor to save once they are written."""

    rows: DataFrame
    cursor: int | str | dict | None


def table_path(root: str, table: str) -> str:
    return f"{root}/{table}.parquet"


def read_table(
    spark: SparkSession,
    source: Source,
    table: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. If `columns` is given, only those are selected and need to exist.

    Database reads are partitioned on the first column, which must be an integer key.
    """
    source = (
        get_warehouse_source(source)
        if table == FACTS or table in DIMENSION_KEYS
        else source
    )
    if not isinstance(source, Database):
        df = spark.read.schema(TABLES[table]).parquet(table_path(source, table))
        return df.select(*columns) if columns else df
    key_col = (columns or column_names(TABLES[table]))[0]
    return _scan_database(
        spark, source, table, key_col, source.key_range(spark, table, key_col), columns
    )


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a stream reader limited to `max_files` new files per batch, or unlimited if not set."""
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, root: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files."""
    # A stream's path must be a directory or a glob; the braces make it a glob that also matches a single file.
    return (
        file_stream_reader(spark, max_files)
        .schema(TABLES[table])
        .parquet(table_path(root, f"{{{table}}}"))
    )


def filter_after_cursor(
    df: DataFrame, cursor_col: str, last: int | str | None
) -> Increment:
    """Return the rows whose cursor value is greater than `last` (all if None), along with the new cursor.

    The new cursor is computed first and used as an upper bound, so rows that arrive later are left for the next poll.
    """
    cursor = F.col(cursor_col)
    new_df = df if last is None else df.filter(cursor > last)
    max_cursor = new_df.agg(F.max(cursor)).first()[0]
    return Increment(
        new_df.filter(cursor <= F.lit(max_cursor)),
        last if max_cursor is None else max_cursor,
    )


def read_incremental(
    spark: SparkSession, source: Source, table: str, cursor_col: str, last: int | None
) -> Increment:
    """Poll a table for rows after a cursor. The range filter is pushed down to the database or the Parquet scan."""
    if not isinstance(source, Database):
        return filter_after_cursor(read_table(spark, source, table), cursor_col, last)
    bounds = source.key_range(spark, table, cursor_col, above=last)
    df = _scan_database(spark, source, table, cursor_col, bounds)
    if not bounds:
        return Increment(df.filter(F.lit(False)), last)
    return Increment(
        df.filter(F.col(cursor_col).between(bounds[0], bounds[-1])), bounds[-1]
    )


def sort_increment(increment: Increment, cursor_col: str) -> Increment:
    """Sort each partition by the cursor, without a shuffle, so written row groups have narrow min/max ranges."""
    return increment._replace(rows=increment.rows.sortWithinPartitions(cursor_col))


def _scan_database(
    spark: SparkSession,
    database: Database,
    table: str,
    key_col: str,
    bounds: range,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a database table, adding a null `arrival_ts` if missing, as upstream tables do not record arrival time."""
    df = database.scan(spark, table, TABLES[table], key_col, bounds)
    if "arrival_ts" not in map(str.lower, df.columns):
        df = df.withColumn("arrival_ts", F.lit(None).cast("timestamp"))
    return df.select(*(columns or column_names(TABLES[table])))
