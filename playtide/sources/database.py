"""Partitioned table reads over a JDBC connection."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_BACKTICK_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and read options.

    Attributes:
        url: JDBC URL.
        properties: connection options such as `user` and `password`. Excluded from logs and messages.
        namespace: SQL schema that holds the tables, if not the connection's default.
        connections: number of tasks that read or write a table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    namespace: str | None = None
    connections: int = 8
    fetch_size: int = 10_000

    def qualified(self, table: str) -> str:
        return f"{self.namespace}.{table}" if self.namespace else table

    def quoted(self, column: str) -> str:
        return (
            f"`{column}`" if self.url.startswith(_BACKTICK_DIALECTS) else f'"{column}"'
        )

    def key_range(
        self, spark: SparkSession, table: str, key_col: str, above: int | None = None
    ) -> range:
        """Query the database for the min-to-max range of an integer key. The range is empty if there are no rows."""
        column = self.quoted(key_col)
        query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.qualified(table)}"
        if above is not None:
            query += f" WHERE {column} > {int(above)}"
        min_key, max_key = self._reader(spark).option("query", query).load().first()
        return range(0) if min_key is None else range(int(min_key), int(max_key) + 1)

    def scan(
        self, spark: SparkSession, table: str, schema: str, key_col: str, bounds: range
    ) -> DataFrame:
        """Read the whole table in parallel. `bounds` sets the partition boundaries and does not filter rows."""
        reader = self._reader(spark).options(
            dbtable=self.qualified(table), customSchema=schema
        )
        if bounds:
            reader.options(
                partitionColumn=key_col,
                lowerBound=bounds[0],
                upperBound=bounds[-1],
                numPartitions=self.connections,
            )
        return reader.load()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.fetch_size, **self.properties
        )
