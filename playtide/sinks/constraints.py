"""Table constraints, validated before writing because Parquet does not enforce them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """Raised when rows violate the target table's constraints."""


@dataclass(frozen=True)
class Constraints:
    """A table's unique, non-null `key`, maximum string lengths in code points, and target numeric types."""

    key: Sequence[str]
    max_len: Mapping[str, int] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)

    def row_violation(self) -> Column:
        """Return a row's first violation (`null_key`, `too_long` or `overflow`, in that order), or null if valid."""
        return F.coalesce(
            *[F.when(F.isnull(name), "null_key") for name in self.key],
            *[
                F.when(F.length(name) > limit, "too_long")
                for name, limit in self.max_len.items()
            ],
            *[
                F.when(
                    F.isnotnull(name) & F.col(name).try_cast(data_type).isNull(),
                    "overflow",
                )
                for name, data_type in self.types.items()
            ],
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one `violation` per invalid key. Row-level violations take precedence over `duplicate_key`."""
        violation = F.coalesce(
            F.min(self.row_violation()), F.when(F.count("*") > 1, "duplicate_key")
        )
        return (
            df.groupBy(*self.key)
            .agg(violation.alias("violation"))
            .filter(F.isnotnull("violation"))
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast validated rows to the table's column types."""
        return df.withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in self.types.items()
            }
        )


def enforce_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Validate `df` against `constraints` and cast it to the table's column types.

    Raises:
        ConstraintError: if validation fails. The message includes the number of invalid keys per violation type.
    """
    violation_counts = dict(
        constraints.violations(df).groupBy("violation").count().collect()
    )
    if violation_counts:
        raise ConstraintError(f"rows break the table's constraints: {violation_counts}")
    return constraints.conform(df)
