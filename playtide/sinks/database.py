"""Upserts into a SQL table over JDBC."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.sinks.constraints import Constraints, enforce_constraints
from playtide.sources.database import Database


def upsert_into_database(
    updates: DataFrame, database: Database, table: str, constraints: Constraints
) -> None:
    """Atomically upsert rows by key, creating the table if it does not exist.

    Spark loads a staging table in parallel, then a single transaction applies it to the target using standard SQL.
    A retried task can stage its rows twice, so the staged rows are deduplicated on insert.

    Raises:
        ConstraintError: if the rows violate the constraints. Raised before anything is written.
    """
    spark = updates.sparkSession
    validated_df = enforce_constraints(updates, constraints)
    target = database.qualified(table)
    staging = database.qualified(f"staging_{uuid.uuid4().hex}")
    columns = ", ".join(map(database.quoted, updates.columns))
    join_condition = " AND ".join(
        f"staged.{key} = {target}.{key}"
        for key in map(database.quoted, constraints.key)
    )
    for table_name in (target, staging):
        _append(validated_df.filter(F.lit(False)), database, table_name, constraints)
    try:
        _append(validated_df, database, staging, constraints)
        with _transaction(spark, database) as execute:
            execute(
                f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} staged WHERE {join_condition})"
            )
            execute(
                f"INSERT INTO {target} ({columns}) SELECT DISTINCT {columns} FROM {staging}"
            )
    finally:
        with _transaction(spark, database) as execute:
            execute(f"DROP TABLE {staging}")


def _append(
    df: DataFrame, database: Database, table: str, constraints: Constraints
) -> None:
    options = {"numPartitions": str(database.connections), **database.properties}
    if constraints.max_len:
        max_lengths = constraints.max_len.items()
        options["createTableColumnTypes"] = ", ".join(
            f"{name} VARCHAR({length})" for name, length in max_lengths
        )
    df.write.jdbc(database.url, table, "append", options)


@contextmanager
def _transaction(
    spark: SparkSession, database: Database
) -> Iterator[Callable[[str], int]]:
    """Yield a function that executes SQL statements in one transaction. Commit on success and roll back on error."""
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(database.properties))
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement().executeUpdate
            connection.commit()
        finally:
            connection.rollback()
