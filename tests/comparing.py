"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from playtide.schemas import TABLES


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = to_arrow(actual)
    expected_table = to_arrow(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"got\n{actual_table.schema}\nexpected\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"got {actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"


def rows(result: DataFrame | pa.Table, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls last. Selecting `columns` only applies to DataFrames."""
    table = (
        result.select(*(columns or ["*"])).toArrow()
        if isinstance(result, DataFrame)
        else result
    )
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def values(result: DataFrame | pa.Table) -> list:
    """Collect the first column as a list, preserving row order."""
    return (
        (result.toArrow() if isinstance(result, DataFrame) else result)
        .column(0)
        .to_pylist()
    )


def data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
